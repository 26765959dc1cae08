"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place loses the table if the job fails midway, and cannot tell a
replayed batch from a new one. Instead, each write goes to a new folder and is committed by adding
a small versioned manifest that lists the active folders::

    <path>/data/<write>/[<partition column>=<value>/]part-*.parquet
    <path>/versions/<number>.json

Nothing is overwritten or deleted, so readers of an earlier version keep a consistent snapshot.
Concurrent writers are not supported.

Appends use tiered compaction: once a tier has a fixed number of folders, they are merged into one
folder in the next tier. This keeps the folder count low and rewrites each row only a logarithmic
number of times.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitparade.session import default_settings
from hitparade.sources.filesystem import FileSystem

COMPACTION_INTERVAL = 16

_UNPARTITIONED = ""

# Tasks that write to only a few partitions keep one file open per partition to avoid a sort.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "5"}


@dataclass(frozen=True)
class Partitioning:
    """Partition spec that assigns rows to folders named ``<name>=<value>``.

    ``value`` must be a non-empty, low-cardinality string, such as a month.
    """

    name: str
    value: Column


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    last_batch: int | None = None
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    tiers: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    ``partitioning`` is only required for writing. If ``columns`` declares a schema, the table reads
    as empty before the first write. ``condense`` transforms rows during compaction, for example by
    summing increments; by default they are only rebalanced.

    Every write takes an optional ``batch`` ID, which is committed with the data. A write whose ID
    is not greater than the last committed one is skipped, making replays idempotent. A write may
    also take a ``verify`` callback, which receives the written rows before the commit and can
    abort it by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        columns: StructType | str | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partitioning = partitioning
        self._condense = condense or self.rebalanced
        self._compact_every = max(compact_every, 2)
        self._files = FileSystem(spark, path)
        schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        self._manifest = _Manifest(schema=schema.jsonValue() if schema else None)

    @property
    def is_partitioned(self) -> bool:
        """Whether writes are partitioned."""
        return self._partitioning is not None

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._current().version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the given batch ID has already been committed."""
        last_batch = self._current().last_batch
        return batch is not None and last_batch is not None and batch <= last_batch

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        manifest = self._current()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        selected_partitions = manifest.folders if partitions is None else partitions
        return self._read(
            {name: manifest.folders.get(name, []) for name in selected_partitions}
        )

    def _read(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for rel_paths in folders.values()
            for folder in rel_paths
        ]
        schema = StructType.fromJson(self._manifest.schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``df``."""
        if self._partitioning is None:
            return [_UNPARTITIONED]
        return sorted(
            row[0] for row in df.select(self._partitioning.value).distinct().collect()
        )

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to avoid small files and spread large partitions across writers."""
        if self._partitioning is None:
            return df.hint("rebalance")
        name = self._partitioning.name
        return (
            df.withColumn(name, self._partitioning.value)
            .hint("rebalance", name)
            .drop(name)
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        batch: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or the whole table by default."""
        if not self.has_batch(batch):
            folders = self._current().folders
            targets = folders if partitions is None else partitions
            self._exchange(
                {name: folders.get(name, []) for name in targets}, df, batch, verify
            )

    def append(
        self,
        df: DataFrame,
        *,
        batch: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append ``df``, then compact the tiers that have reached the threshold."""
        if not self.has_batch(batch):
            self._exchange({}, df, batch, verify, tier=0)
        tier = 0
        while to_compact := self._due(tier):
            tier += 1
            self._exchange(
                to_compact, self._condense(self._read(to_compact)), tier=tier
            )

    def compact(self) -> None:
        """Rewrite the whole table into well-sized files in a single commit."""
        self.replace(self._condense(self.read()))

    def _due(self, tier: int) -> dict[str, list[str]]:
        manifest = self._current()
        in_tier = {
            partition: [
                folder for folder in rel_paths if manifest.tiers.get(folder) == tier
            ]
            for partition, rel_paths in manifest.folders.items()
        }
        return {
            name: paths
            for name, paths in in_tier.items()
            if len(paths) >= self._compact_every
        }

    def _exchange(
        self,
        removed: dict[str, list[str]],
        df: DataFrame,
        batch: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        tier: int | None = None,
    ) -> None:
        """Commit a version in which ``df`` replaces the ``removed`` folders of each partition."""
        previous = self._current()
        folders = {
            partition: retained
            for partition, rel_paths in previous.folders.items()
            if (
                retained := [
                    path for path in rel_paths if path not in removed.get(partition, ())
                ]
            )
        }
        if folders:
            self._require_same_columns(df.schema, StructType.fromJson(previous.schema))
        remaining = {folder for rel_paths in folders.values() for folder in rel_paths}
        tiers = {
            folder: level
            for folder, level in previous.tiers.items()
            if folder in remaining
        }
        for partition, folder in self._write(df, verify).items():
            folders[partition] = [*folders.get(partition, []), folder]
            if tier is not None:
                tiers[folder] = tier
        last_batch = previous.last_batch if batch is None else batch
        updated = _Manifest(
            previous.version + 1, last_batch, df.schema.jsonValue(), folders, tiers
        )
        self._files.create_text(
            self._manifest_path(updated.version), json.dumps(asdict(updated))
        )
        self._manifest = updated

    def current_folders(self) -> list[str]:
        """Return the active data folders. Any other folder under ``data`` is safe to expire."""
        folders = self._current().folders.values()
        return sorted(
            f"{self.path}/{folder}" for rel_paths in folders for folder in rel_paths
        )

    def _require_same_columns(self, actual: StructType, expected: StructType) -> None:
        if actual.simpleString() != expected.simpleString():
            raise ValueError(
                f"{self.path} holds {expected.simpleString()}, not {actual.simpleString()}"
            )

    def _write(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None
    ) -> dict[str, str]:
        """Write ``df`` to a new folder and return the relative path of each partition."""
        folder = f"data/{uuid.uuid4().hex}"
        output_path = f"{self.path}/{folder}"
        if self._partitioning is None:
            df.write.parquet(output_path)
            new_folders = {_UNPARTITIONED: folder}
        else:
            partition_col = self._partitioning.name
            output_df = df.withColumn(partition_col, self._partitioning.value)
            with default_settings(df.sparkSession, _WRITE_SETTINGS):
                output_df.write.partitionBy(partition_col).parquet(output_path)
            new_folders = {
                unquote(
                    subfolder.removeprefix(f"{partition_col}=")
                ): f"{folder}/{subfolder}"
                for subfolder in self._files.names(output_path)
                if subfolder.startswith(f"{partition_col}=")
            }
        if verify is not None:
            paths = [f"{self.path}/{folder}" for folder in new_folders.values()] or [
                output_path
            ]
            verify(self.spark.read.schema(df.schema).parquet(*paths))
        return new_folders

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _current(self) -> _Manifest:
        """Return the latest manifest.

        Versions are contiguous, so an exponential search avoids a directory listing.
        """
        version, stride = self._manifest.version, 1
        while stride:
            if self._files.exists(self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._manifest.version:
            manifest_data = json.loads(
                self._files.read_text(self._manifest_path(version))
            )
            self._manifest = _Manifest(**manifest_data)
        return self._manifest
