"""Streaming jobs that forward or apply messages from the chart update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitparade.charts.slots import TitleCounts
from hitparade.functions.missing import not_null
from hitparade.operators.filters import filter_above
from hitparade.operators.joins import lookup_join
from hitparade.schema import (
    CHART_UPDATES_SCHEMA,
    EDITION_KEYS,
    HIT_STREAMS_THRESHOLD,
    SLOT_KEYS,
)
from hitparade.sources.stored_table import StoredTable
from hitparade.streaming.job import StreamJob, deduplicate_stream


class HitFeed(StreamJob):
    """Deduplicates messages above ``min_streams`` and appends each to a table on first arrival."""

    def __init__(
        self, spark: SparkSession, folder: str, min_streams: int = HIT_STREAMS_THRESHOLD
    ) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/hits", columns=CHART_UPDATES_SCHEMA)
        self._min_streams = min_streams

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_above(stream_df, "streams", self._min_streams))

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.append(rows, batch=batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("sent_at")


class CurrentCharts(StreamJob):
    """Maintains the latest edition of each region's charts, with corrections applied.

    A newer edition replaces all rows of the previous one. Within an edition, each slot keeps the
    message with the latest ``sent_at``, breaking ties by the highest ``update_id``.
    """

    _MESSAGE = ("sent_at", "update_id", "title", "artist", "streams")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = StructType(
            [CHART_UPDATES_SCHEMA[name] for name in (*SLOT_KEYS, *self._MESSAGE)]
        )
        self.table = StoredTable(spark, f"{folder}/places", columns=schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(not_null(*SLOT_KEYS)).select(*SLOT_KEYS, *self._MESSAGE)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        union_df = self.table.read().unionByName(rows)
        latest_df = union_df.groupBy("region", "chart").agg(
            F.max("chart_date").alias("chart_date")
        )
        slots_df = (
            lookup_join(union_df, latest_df, EDITION_KEYS, "inner")
            .groupBy(*SLOT_KEYS)
            .agg(F.max(F.struct(*self._MESSAGE)).alias("winner"))
        )
        self.table.replace(slots_df.select(*SLOT_KEYS, "winner.*"), batch=batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "region",
            "chart",
            "chart_rank",
            "chart_date",
            "update_id",
            "title",
            "artist",
            "streams",
        )


class LiveTitleCounts(StreamJob):
    """Applies the feed to title counts. Initialize them from an export with ``table.store``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = TitleCounts(spark, folder)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.apply(rows, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
