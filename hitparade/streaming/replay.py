"""Backfill a streaming job by moving stored data into its landing directory in batches.

The job stops after each batch and resumes from its checkpoint for the next, as it does when a
scheduler runs it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.operators.joins import lookup_join
from hitparade.operators.ordering import with_row_index
from hitparade.sources.csv_files import restore_files
from hitparade.sources.csv_lines import stream_file_paths
from hitparade.sources.filesystem import FileSystem
from hitparade.streaming.job import StreamJob

DEFAULT_N_BATCHES = 3

_BATCH_COLUMN = "wave"


def replay_table(
    job: StreamJob, df: DataFrame, n_batches: int = DEFAULT_N_BATCHES
) -> DataFrame:
    """Replay every row of ``df`` through a new job and return the job's result.

    Rows are assigned round-robin, which gives evenly sized batches without a shuffle. Job results
    do not depend on arrival order.
    """
    batched_df = df.withColumn(
        _BATCH_COLUMN, F.monotonically_increasing_id() % n_batches
    )
    batched_df.write.partitionBy(_BATCH_COLUMN).parquet(_staging_path(job))
    reader = job.spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    return _replay_batches(job, reader.parquet(_create_landing_folder(job)))


def replay_csv_files(
    job: StreamJob, archive_df: DataFrame, n_batches: int = 2
) -> DataFrame:
    """Replay the files of a CSV archive through a new job, assigning each file to one batch."""
    files_df = with_row_index(
        archive_df.select("file_name").distinct(), "file_name", _BATCH_COLUMN
    )
    batched_df = lookup_join(
        archive_df,
        files_df.withColumn(_BATCH_COLUMN, F.col(_BATCH_COLUMN) % n_batches),
        "file_name",
    )
    restore_files(batched_df, _staging_path(job), subfolders=[_BATCH_COLUMN])
    return _replay_batches(
        job, stream_file_paths(job.spark, _create_landing_folder(job))
    )


def _staging_path(job: StreamJob) -> str:
    return f"{job.folder}/waiting"


def _landing_path(job: StreamJob) -> str:
    return f"{job.folder}/landing"


def _create_landing_folder(job: StreamJob) -> str:
    FileSystem(job.spark, job.folder).make_folder(_landing_path(job))
    return _landing_path(job)


def _replay_batches(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    fs = FileSystem(job.spark, job.folder)
    for name in fs.names(_staging_path(job)):
        if name.startswith(f"{_BATCH_COLUMN}="):
            fs.move(f"{_staging_path(job)}/{name}", f"{_landing_path(job)}/{name}")
            job.catch_up(stream_df)
    return job.result()
