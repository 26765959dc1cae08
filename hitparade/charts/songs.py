"""Chart performance metrics per song. A song is identified by its exact title and artist.

All windows run after aggregating to one row per song, chart and day, so window partitions are
bounded by the number of days, regardless of duplicate entries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.functions.ranks import valid_rank
from hitparade.operators.groups import apply_per_group
from hitparade.operators.joins import broadcast_if_small, lookup_join
from hitparade.operators.ordering import top_per_group
from hitparade.schema import EDITION_KEYS, HIT_STREAMS_THRESHOLD, SONG_KEYS
from hitparade.sources.scratch import materialize

_SONG_CHART_KEY = ("region", "chart", *SONG_KEYS)

# A chart's edition dates are stored as a bitmap, in pages of 64 days with one bit per day.
_BITMAP_PAGE = "shiftright(datediff(chart_date, DATE '1970-01-01'), 6)"
_DAY_BIT = "shiftleft(1L, datediff(chart_date, DATE '1970-01-01') & 63)"
_EARLIER_DAYS_MASK = "~shiftleft(-1L, datediff(chart_date, DATE '1970-01-01') & 63)"
_PAGE_BYTES = 160


def daily_streams(entries: DataFrame) -> DataFrame:
    """Return each song's streams per region and day, taking the max to avoid double counting."""
    group_keys = ["region", *SONG_KEYS, "chart_date"]
    valid_entries = entries.where(not_null(*group_keys, "streams"))
    return valid_entries.groupBy(*group_keys).agg(F.max("streams").alias("streams"))


def daily_best_ranks(entries: DataFrame) -> DataFrame:
    """Return each song's best rank in each edition that lists it, or null if none is valid."""
    group_keys = ["region", "chart", "chart_date", *SONG_KEYS]
    valid_entries = entries.where(not_null(*group_keys))
    return valid_entries.groupBy(*group_keys).agg(
        F.min(valid_rank()).alias("chart_rank")
    )


def monthly_top_songs(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most streamed songs per region and month; ties go by title, then artist."""
    monthly_totals = (
        daily_streams(entries)
        .groupBy(
            "region", F.trunc("chart_date", "month").alias("chart_month"), *SONG_KEYS
        )
        .agg(F.sum("streams").alias("total_streams"), F.count("*").alias("n_days"))
    )
    top = top_per_group(
        monthly_totals,
        ["region", "chart_month"],
        [F.desc("total_streams"), *SONG_KEYS],
        n,
    )
    return top.select(
        "region", "chart_month", "pos", *SONG_KEYS, "total_streams", "n_days"
    )


def hit_songs(
    entries: DataFrame, min_streams: int = HIT_STREAMS_THRESHOLD
) -> DataFrame:
    """Summarize songs that exceeded ``min_streams`` in a day: day count, region count and peak.

    Ties for the peak are broken by earliest date, then by region.
    """
    peak = F.struct((-F.col("streams")).alias("negated"), "chart_date", "region")
    by_region = (
        daily_streams(entries.where(F.col("streams") > min_streams))
        .groupBy(*SONG_KEYS, "region")
        .agg(
            F.count("*").alias("n_days"),
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            F.min(peak).alias("peak"),
        )
    )
    return by_region.groupBy(*SONG_KEYS).agg(
        F.sum("n_days").alias("n_hit_days"),
        F.count("*").alias("n_regions"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (-F.min("peak")["negated"]).alias("peak_streams"),
        F.min("peak")["chart_date"].alias("peak_date"),
        F.min("peak")["region"].alias("peak_region"),
    )


def chart_movements(entries: DataFrame) -> DataFrame:
    """Classify each ranked song's day-over-day movement as up, down, same, new or return."""
    date_window = Window.partitionBy(*_SONG_CHART_KEY).orderBy("chart_date")
    days_since_previous = F.datediff(
        "chart_date", F.lag("chart_date").over(date_window)
    )
    previous_rank = F.when(
        days_since_previous == 1, F.lag("chart_rank").over(date_window)
    )
    movement = (
        F.when(days_since_previous.isNull(), "new")
        .when(days_since_previous > 1, "return")
        .when(F.col("chart_rank") < previous_rank, "up")
        .when(F.col("chart_rank") > previous_rank, "down")
        .otherwise("same")
    )
    movement_cols = {"previous_rank": previous_rank, "movement": movement}
    ranked = entries.where(
        not_null(*EDITION_KEYS, *SONG_KEYS) & (F.col("chart_rank") >= 1)
    )
    return apply_per_group(
        ranked,
        _SONG_CHART_KEY,
        lambda rows: daily_best_ranks(rows).withColumns(movement_cols),
    )


def _edition_bitmaps(entries: DataFrame) -> DataFrame:
    """Build each chart's bitmap pages: edition ``days`` and the edition count on earlier pages."""
    preceding_window = (
        Window.partitionBy("region", "chart")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pages = materialize(
        entries.groupBy("region", "chart", F.expr(_BITMAP_PAGE).alias("page"))
        .agg(F.bit_or(F.expr(_DAY_BIT)).alias("days"))
        .withColumn(
            "n_earlier", F.zeroifnull(F.sum(F.bit_count("days")).over(preceding_window))
        ),
        "calendar",
    )
    n_bytes = F.sum(
        _PAGE_BYTES + 2 * (F.octet_length("region") + F.octet_length("chart"))
    )
    return broadcast_if_small(pages, pages.agg(n_bytes).first()[0] or 0)


def chart_runs(entries: DataFrame) -> DataFrame:
    """Return each song's runs of consecutive chart editions, with their length and best rank.

    An edition without the song ends a run; a day without an edition does not.
    """
    valid_entries = entries.where(not_null(*EDITION_KEYS, *SONG_KEYS))
    bitmaps = _edition_bitmaps(valid_entries)
    edition_index = F.col("n_earlier") + F.bit_count(
        F.col("days").bitwiseAND(F.expr(_EARLIER_DAYS_MASK))
    )
    appearance_number = F.row_number().over(
        Window.partitionBy(*_SONG_CHART_KEY).orderBy("chart_date")
    )

    def aggregate_runs(rows: DataFrame) -> DataFrame:
        ranks = daily_best_ranks(rows).withColumn("page", F.expr(_BITMAP_PAGE))
        return (
            lookup_join(ranks, bitmaps, ("region", "chart", "page"))
            .withColumn("editions_missed", edition_index - appearance_number)
            .groupBy(*_SONG_CHART_KEY, "editions_missed")
            .agg(
                F.min("chart_date").alias("start_date"),
                F.max("chart_date").alias("end_date"),
                F.count("*").alias("n_editions"),
                F.min("chart_rank").alias("best_rank"),
            )
            .drop("editions_missed")
        )

    return apply_per_group(valid_entries, _SONG_CHART_KEY, aggregate_runs)
