"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitparade.session import default_settings
from hitparade.sources.scratch import temporary_tables
from hitparade.sources.stored_table import StoredTable

# Messages can be arbitrarily late, so state cannot expire; RocksDB keeps it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchLog(Protocol):
    """A sink that tracks which batch IDs it has committed."""

    def has_batch(self, batch: int) -> bool:
        """Return whether the given batch ID has already been committed."""


class StreamJob(ABC):
    """A streaming query that stores its output and checkpoint under ``folder``.

    Spark replays an interrupted micro-batch with the same ID and rows, and stored tables skip IDs
    they have already committed, which gives exactly-once semantics. ``table`` must be the sink
    that ``store`` writes last.
    """

    table: BatchLog

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply filters and stateful operators to the stream before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint, passing keywords to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._store_batch)
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _store_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark commits state only as a batch is consumed, so a replay must still be read.
            rows.write.format("noop").mode("append").save()
        else:
            with temporary_tables(self.spark):
                self.store(rows, batch_id)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch, no matter how late duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a hot key to one task; partial aggregation
    combines them before the shuffle. A row is new if all its occurrences have the same batch
    timestamp, which Spark preserves on replay. Whole rows are kept in state, so pass only the
    required columns.
    """
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def add_to_totals(
    table: StoredTable, df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add the increments in ``df`` to totals by ``keys``, rewriting only affected partitions."""
    sum_exprs = [F.sum(name).alias(name) for name in df.drop(*keys).columns]

    def sum_by_keys(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*sum_exprs)

    if not table.is_partitioned:
        table.replace(sum_by_keys(table.read().unionByName(df)), batch=batch_id)
        return
    with held(sum_by_keys(df)) as increments_df:
        affected_partitions = table.partitions_of(increments_df)
        totals_df = sum_by_keys(
            table.read(affected_partitions).unionByName(increments_df)
        )
        table.replace(table.rebalanced(totals_df), affected_partitions, batch=batch_id)
