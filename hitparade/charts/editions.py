"""Data quality checks for daily charts. An edition is one chart for one region and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.functions.ranks import valid_rank
from hitparade.schema import EDITION_KEYS


def audit_editions(entries: DataFrame) -> DataFrame:
    """Count data quality violations per edition, setting ``is_valid`` if there are none.

    Counts rows with an invalid rank, rows with a duplicate rank, missing ranks below the maximum
    rank, and rows with negative streams.
    """
    rank = F.col("rank")
    rank_counts = (
        entries.where(not_null(*EDITION_KEYS))
        .groupBy(*EDITION_KEYS, valid_rank().alias("rank"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("streams") < 0).alias("n_negative"),
        )
    )
    violations = {
        "n_bad_ranks": F.sum(F.when(rank.isNull(), F.col("n")).otherwise(0)),
        "n_repeats": F.sum(F.when(rank.isNull(), 0).otherwise(F.col("n") - 1)),
        "n_absent": F.zeroifnull(F.max(rank) - F.count(rank)),
        "n_negative": F.sum("n_negative"),
    }
    return (
        rank_counts.groupBy(*EDITION_KEYS)
        .agg(
            F.sum("n").alias("n_rows"),
            *(count.alias(name) for name, count in violations.items())
        )
        .withColumn("is_valid", F.greatest(*violations) == 0)
    )


def missing_editions(entries: DataFrame) -> DataFrame:
    """Find date gaps between consecutive editions for each region and chart."""
    date_window = Window.partitionBy("region", "chart").orderBy("chart_date")
    return (
        entries.where(not_null(*EDITION_KEYS))
        .select(*EDITION_KEYS)
        .distinct()
        .select(
            "region",
            "chart",
            F.date_add("chart_date", 1).alias("gap_start"),
            F.date_sub(F.lead("chart_date").over(date_window), 1).alias("gap_end"),
        )
        .withColumn("n_days", (F.datediff("gap_end", "gap_start") + 1).cast("bigint"))
        .where(F.col("n_days") > 0)
    )
