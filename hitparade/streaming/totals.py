"""Incremental counts and sums. Each batch updates the stored totals without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.charts.kpis import unpivot_kpi_values
from hitparade.charts.publishing import monthly_partitioning
from hitparade.functions.dates import utc_date
from hitparade.functions.missing import not_null
from hitparade.operators.profile import missing_by_group
from hitparade.schema import CHART_UPDATES_SCHEMA, DATA_COLUMNS
from hitparade.sources.stored_table import StoredTable
from hitparade.streaming.job import StreamJob, add_to_totals, deduplicate_stream, held


class LiveTiles(StreamJob):
    """Maintains exact dashboard KPIs and the distinct message count for the feed.

    Each distinct message ID, title, artist or region is counted in the batch it first arrives in.
    """

    _COUNTED = {
        "n_messages": "message",
        "songs": "title",
        "artists": "artist",
        "regions": "region",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = ", ".join(
            f"{name} bigint" for name in (*self._COUNTED, "total_streams")
        )
        self.table = StoredTable(spark, f"{folder}/tiles", columns=schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        message_streams = F.when(F.col("tile") == "n_messages", F.col("streams"))
        return deduplicate_stream(
            stream_df.withColumn("message", F.col("update_id").cast("string"))
            .select("streams", unpivot_kpi_values(**self._COUNTED))
            .where(not_null("value"))
            .withColumn("streams", message_streams)
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        increments_df = rows.select(
            *(
                (F.col("tile") == kpi).cast("bigint").alias(kpi)
                for kpi in self._COUNTED
            ),
            F.col("streams").alias("total_streams"),
        )
        add_to_totals(self.table, increments_df, [], batch_id)

    def result(self) -> DataFrame:
        return self.table.read().agg(
            *(F.zeroifnull(F.sum(kpi)).alias(kpi) for kpi in self._COUNTED),
            F.sum("total_streams").alias("total_streams"),
        )


class WeeklyTitleCounts(StreamJob):
    """Counts each title's entries per chart and week. Weeks start on Monday.

    A late entry counts in the week of its chart date, however late it is.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "week_start date, chart string, title string, n bigint"
        self.table = StoredTable(
            spark, f"{folder}/counts", monthly_partitioning("week_start"), schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        week_start = F.trunc("chart_date", "week").alias("week_start")
        return stream_df.select(week_start, "chart", "title").dropna()

    def store(self, rows: DataFrame, batch_id: int) -> None:
        add_to_totals(
            self.table, rows.withColumn("n", F.lit(1)), rows.columns, batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyTotals(StreamJob):
    """Sums the streams of on-time messages per region and chart date.

    A message sent more than ``max_delay_days`` UTC calendar days after its chart date is excluded
    from the sum, counted as late and written to a side table. Lateness is derived from the message
    rather than a watermark, so it does not depend on arrival order.
    """

    _DAY = ("region", "chart_date")

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_days: int = 7
    ) -> None:
        super().__init__(spark, folder)
        schema = "region string, chart_date date, n_on_time bigint, n_late bigint, total_streams bigint"
        self.table = StoredTable(
            spark, f"{folder}/totals", monthly_partitioning(), schema
        )
        self._late = StoredTable(spark, f"{folder}/late", columns=CHART_UPDATES_SCHEMA)
        self._max_delay_days = max_delay_days

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = F.datediff(utc_date("sent_at"), "chart_date") > self._max_delay_days
        late_message = F.when(is_late, F.struct(*CHART_UPDATES_SCHEMA.names)).alias(
            "late_message"
        )
        valid_df = stream_df.where(not_null(*self._DAY))
        return deduplicate_stream(
            valid_df.select("update_id", *self._DAY, "streams", late_message)
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        is_late = not_null("late_message")
        increments_df = rows.select(
            *self._DAY,
            (~is_late).cast("bigint").alias("n_on_time"),
            is_late.cast("bigint").alias("n_late"),
            F.when(~is_late, F.col("streams")).alias("total_streams"),
        )
        with held(rows):
            self._late.append(
                rows.where(is_late).select("late_message.*"), batch=batch_id
            )
            add_to_totals(self.table, increments_df, self._DAY, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def late_messages(self) -> DataFrame:
        """Return the deduplicated late messages."""
        return self._late.read()


class MissingValueMonitor(StreamJob):
    """Counts the feed's messages and missing values per data column and UTC send date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "sent_date date, column_name string, n_messages bigint, n_missing bigint"
        )
        self.table = StoredTable(spark, f"{folder}/report", columns=schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        flags = (F.when(not_null(name), True).alias(name) for name in DATA_COLUMNS)
        messages_df = stream_df.select(
            "update_id", utc_date("sent_at").alias("sent_date"), *flags
        )
        return deduplicate_stream(messages_df).drop("update_id")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        increments_df = (
            missing_by_group(rows, "sent_date")
            .where(F.col("column_name") != "sent_date")
            .select(
                "sent_date",
                "column_name",
                F.col("n_rows").alias("n_messages"),
                "n_missing",
            )
        )
        add_to_totals(self.table, increments_df, ["sent_date", "column_name"], batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
