"""Smoothed time series of daily streams for line charts.

Each series is aggregated to one row per day before window functions are applied, so window
partition size is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.charts.songs import daily_streams
from hitparade.functions.missing import not_null
from hitparade.functions.ranks import valid_rank
from hitparade.operators.filters import filter_equals
from hitparade.operators.rolling import WINDOW_ROWS, full_window_mean, trailing_window
from hitparade.schema import FEATURED_TITLE, SONG_KEYS


def title_history(
    entries: DataFrame, title: str = FEATURED_TITLE, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Aggregate a title by day across artists, regions and charts, omitting days it did not chart."""
    frame = trailing_window(
        Window.partitionBy("title").orderBy("chart_date"), window_size
    )
    return (
        filter_equals(entries, "title", title)
        .where(not_null("chart_date"))
        .groupBy("title", "chart_date")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("region").alias("n_regions"),
            F.min(valid_rank()).alias("best_rank"),
            F.sum("streams").alias("total_streams"),
        )
        .withColumn(
            "smoothed_streams",
            full_window_mean(F.col("total_streams"), frame, window_size),
        )
        .drop("title")
    )


def region_streams_smoothed(
    entries: DataFrame, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Return streams and their rolling mean for every calendar day in each region's date range.

    A day without stream data is null rather than 0, as is the mean of any window containing it, so
    outages show as gaps.
    """
    date_window = Window.partitionBy("region").orderBy("chart_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("chart_date").over(date_window), 1), "chart_date"
    )
    mean = full_window_mean(
        F.col("total_streams"), trailing_window(date_window, window_size), window_size
    )
    return (
        entries.where(not_null("region", "chart_date"))
        .groupBy("region", "chart_date")
        .agg(F.sum("streams").alias("streams"))
        .withColumn("days", F.sequence("chart_date", fill_end_date))
        .select(
            "region", "streams", F.posexplode("days").alias("days_since", "chart_date")
        )
        .select(
            "region",
            "chart_date",
            F.when(F.col("days_since") == 0, F.col("streams")).alias("total_streams"),
        )
        .withColumn("smoothed_streams", mean)
    )


def song_streams_smoothed(
    entries: DataFrame, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Return streams per song and region, with a rolling mean over ``window_size`` chart days.

    Days before the first full window are dropped.
    """
    frame = trailing_window(
        Window.partitionBy("region", *SONG_KEYS).orderBy("chart_date"), window_size
    )
    return (
        daily_streams(entries)
        .withColumn(
            "smoothed_streams", full_window_mean(F.col("streams"), frame, window_size)
        )
        .where(not_null("smoothed_streams"))
    )
