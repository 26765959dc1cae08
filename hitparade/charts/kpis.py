"""Dashboard KPIs by dimension and over time."""

from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.operators.sketches import distinct_sketch

_CUBE_DIMENSIONS = ("region", "chart", "chart_month")
_UNFILTERED = "all"
_WEEK_DAYS = 7

# Days are packed into 64-bit words: bit i of word w is day 64 * w + i since the Unix epoch.
_WORD_SHIFT = 6
_DAYS_PER_WORD = 1 << _WORD_SHIFT


def unpivot_kpi_values(**tiles: str) -> Column:
    """Unpivot to one row per KPI, with its name (``tile``) and its source column's ``value``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(tile).alias("tile"), F.col(column).alias("value"))
                for tile, column in tiles.items()
            )
        )
    )


def _count_kpi_values(tile: str) -> Column:
    return F.count(F.when(F.col("tile") == tile, F.col("value"))).alias(tile)


def kpi_cube(entries: DataFrame) -> DataFrame:
    """Compute the KPIs for every grouping set of region, chart and month.

    ``level`` lists the grouping columns, or is ``all`` for the grand total. A row with a null in a
    grouping column is excluded from that level only. The table is pre-aggregated before it is
    expanded into the eight grouping sets.
    """
    kpi_columns = {"songs": "title", "artists": "artist", "regions": "region"}
    month = F.trunc("chart_date", "month").alias("chart_month")
    subsets = [
        subset
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for subset in combinations(_CUBE_DIMENSIONS, size)
    ]
    level = _level_name(lambda column: F.grouping(column) == 0)
    distinct_values = (
        entries.groupBy("region", "chart", month, "title", "artist")
        .agg(F.sum("streams").alias("streams"))
        .select(*_CUBE_DIMENSIONS, "streams", unpivot_kpi_values(**kpi_columns))
        .groupingSets(
            [[*subset, "tile", "value"] for subset in subsets],
            *_CUBE_DIMENSIONS,
            "tile",
            "value",
        )
        .agg(level.alias("level"), F.sum("streams").alias("streams"))
        .where(F.col("level") == _level_name(not_null))
    )

    # Unpivoting repeats each entry per KPI, so sum streams for just one to avoid double counting.
    streams = F.sum(F.when(F.col("tile") == "regions", F.col("streams")))
    grand_total_placeholder = entries.sparkSession.range(1).select(
        F.lit(_UNFILTERED).alias("level")
    )
    return (
        distinct_values.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("level", *_CUBE_DIMENSIONS)
        .agg(*map(_count_kpi_values, kpi_columns), streams.alias("total_streams"))
    )


def _level_name(is_grouped: Callable[[str], Column]) -> Column:
    label = F.concat_ws(
        ",", *(F.when(is_grouped(column), column) for column in _CUBE_DIMENSIONS)
    )
    return F.when(label == "", _UNFILTERED).otherwise(label)


def kpi_growth(entries: DataFrame) -> DataFrame:
    """Compute cumulative KPIs and the number of new titles for each chart date.

    Each value is counted on its first-seen date, so distinct counts are running sums of new values.
    """
    kpi_columns = {"songs": "title", "artists": "artist", "regions": "region"}
    first_seen = (
        entries.where(not_null("chart_date"))
        .withColumn("day", F.col("chart_date"))
        .groupingSets(
            [[column] for column in (*kpi_columns.values(), "day")],
            *kpi_columns.values(),
            "day",
        )
        .agg(F.min("chart_date").alias("chart_date"), F.sum("streams").alias("streams"))
    )
    daily_increments = first_seen.groupBy("chart_date").agg(
        *(F.count(column).alias(f"new_{tile}") for tile, column in kpi_columns.items()),
        F.sum(F.when(F.col("day").isNotNull(), F.col("streams"))).alias("streams"),
    )

    # Only one row per day remains, so this unpartitioned window is small regardless of table size.
    cumulative_window = Window.orderBy("chart_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_increments.select(
        "chart_date",
        *(
            F.sum(f"new_{tile}").over(cumulative_window).alias(tile)
            for tile in kpi_columns
        ),
        "new_songs",
        F.sum("streams").over(cumulative_window).alias("total_streams"),
    )


def trailing_week_kpis(entries: DataFrame) -> DataFrame:
    """Compute rolling seven-day streams and exact distinct song and artist counts per region.

    Returns one row per region and date with entries; ``n_days`` counts such dates in the window.
    To avoid exploding every entry into seven windows, each value has a bitmask of the days it
    contributes to. Masks are merged before the shuffle, and a day's count is the number of masks
    with that day's bit set.
    """
    valid_entries = entries.where(not_null("region", "chart_date"))
    epoch_day = F.unix_date("chart_date")
    word = F.shiftright(epoch_day, _WORD_SHIFT)
    bit = epoch_day.bitwiseAND(_DAYS_PER_WORD - 1)
    week_window = (
        Window.partitionBy("region").orderBy(epoch_day).rangeBetween(1 - _WEEK_DAYS, 0)
    )
    rolling_totals = (
        valid_entries.groupBy("region", "chart_date")
        .agg(F.sum("streams").alias("streams"))
        .select(
            "region",
            "chart_date",
            word.alias("word"),
            bit.alias("bit"),
            F.count("*").over(week_window).alias("n_days"),
            F.sum("streams").over(week_window).alias("total_streams"),
        )
    )
    day_masks = valid_entries.groupBy(
        "region", word.alias("word"), "title", "artist"
    ).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias(
            "days"
        )
    )
    return rolling_totals.join(
        _rolling_distinct_counts(day_masks), ["region", "word", "bit"]
    ).select("region", "chart_date", "n_days", "songs", "artists", "total_streams")


def _rolling_distinct_counts(day_masks: DataFrame) -> DataFrame:
    """Compute rolling seven-day distinct counts from per-song bitmasks of chart days."""
    current_mask = reduce(
        Column.bitwiseOR, (F.shiftleft("days", lag) for lag in range(_WEEK_DAYS))
    )
    carry_mask = reduce(
        Column.bitwiseOR,
        (
            F.shiftrightunsigned("days", _DAYS_PER_WORD - lag)
            for lag in range(1, _WEEK_DAYS)
        ),
    )
    mask_counts = (
        day_masks.select(
            "*", F.posexplode(F.array(current_mask, carry_mask)).alias("ahead", "mask")
        )
        .where(F.col("mask") != 0)
        .select("*", unpivot_kpi_values(songs="title", artists="artist"))
        .groupBy(
            "region", (F.col("word") + F.col("ahead")).alias("word"), "tile", "value"
        )
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("region", "word", "mask")
        .agg(_count_kpi_values("songs"), _count_kpi_values("artists"))
    )
    return (
        mask_counts.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WORD - 1)))
        )
        .where(F.bit_get("mask", "bit") == 1)
        .groupBy("region", "word", "bit")
        .agg(F.sum("songs").alias("songs"), F.sum("artists").alias("artists"))
    )


def kpi_sketches(entries: DataFrame) -> DataFrame:
    """Build bounded-size HyperLogLog sketches per region and month, to store for ``kpi_rollup``."""
    return (
        entries.where(not_null("region", "chart_date"))
        .groupBy("region", F.trunc("chart_date", "month").alias("chart_month"))
        .agg(
            F.count("*").alias("n_rows"),
            distinct_sketch(F.col("title")).alias("songs"),
            distinct_sketch(F.col("artist")).alias("artists"),
        )
    )


def kpi_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct songs and artists per region, per month and overall from sketches alone."""
    aggregates = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("songs")).alias("songs"),
        F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("artists"),
    ]
    level_dfs = [
        sketches.groupBy(*keys).agg(*aggregates).withColumn("level", F.lit(level))
        for level, keys in {
            "region": ["region"],
            "month": ["chart_month"],
            "all": [],
        }.items()
    ]
    rollup = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs)
    return rollup.select("level", "region", "chart_month", "n_rows", "songs", "artists")
