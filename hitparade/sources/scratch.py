"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory.

Only paths generated by ``new_scratch_path`` in this process are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from hitparade.session import default_settings
from hitparade.sources.filesystem import FileSystem

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Paths tracked by the active ``ScratchTableManager``.
_written_paths: ContextVar[list[str] | None] = ContextVar("written", default=None)

_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Fallback roots for local sessions without a checkpoint directory. Deleted when Python exits.
_local_roots: dict[SparkContext, tempfile.TemporaryDirectory] = {}


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        _local_roots[sc] = tempfile.TemporaryDirectory(
            prefix="hitparade-", ignore_cleanup_errors=True
        )
        root = _local_roots[sc].name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, grouped with the application's other ones."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_shared_root(spark)}/hitparade-{app_id}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _written_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet with writer ``options``, then read it back.

    The result is a snapshot that survives executor loss and gives downstream steps column pruning
    and accurate size statistics for join planning. Columns are stored by position, so any column
    names are supported.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    positional_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    with default_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        positional_df.write.options(**(options or {})).parquet(path)
    materialized_df = (
        spark.read.schema(positional_df.schema).parquet(path).toDF(*df.columns)
    )
    _folder_by_df[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results. Call only once they are no longer needed."""
    for df in dfs:
        _remove_folders(df.sparkSession, [_folder_by_df.pop(df)])


def _remove_folders(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        FileSystem(spark, path).remove_folder(path)


class ScratchTableManager:
    """Tracks and cleans up the scratch directories created inside ``collecting``."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track the tables written within the block, and delete them if it raises."""
        token = _written_paths.set(self._folders)
        try:
            yield
        except BaseException:
            self.release()
            raise
        finally:
            _written_paths.reset(token)

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` has input files and all of them belong to tracked tables."""
        dir_names = {path.split("/")[-1] for path in self._folders}
        files = df.inputFiles()
        return bool(files) and not any(
            dir_names.isdisjoint(file.split("/")) for file in files
        )

    def release(self, keep: DataFrame | None = None) -> None:
        """Delete tracked tables, except those ``keep`` reads, which pass to the outer manager."""
        files = keep.inputFiles() if keep is not None and self._folders else []
        input_dirs = {name for file in files for name in file.split("/")[:-1]}
        retained_paths = [
            path for path in self._folders if path.split("/")[-1] in input_dirs
        ]
        _remove_folders(
            self._spark, [path for path in self._folders if path not in retained_paths]
        )
        self._folders.clear()
        if (outer_paths := _written_paths.get()) is not None:
            outer_paths.extend(retained_paths)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within the block on exit.

    This keeps long-running jobs from filling the scratch space.
    """
    manager = ScratchTableManager(spark)
    with manager.collecting():
        yield
    manager.release()


def releases_intermediates[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame function to delete its scratch tables, except those its result reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        manager = ScratchTableManager(input_df.sparkSession)
        with manager.collecting():
            result_df = job(*args, **kwargs)
        manager.release(keep=result_df)
        return result_df

    return wrapper


def checkpoint(df: DataFrame) -> DataFrame:
    """Take a reliable checkpoint of ``df``. Cheaper than ``materialize``, but row-oriented."""
    _get_shared_root(df.sparkSession)
    return df.checkpoint()
