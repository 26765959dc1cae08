"""Regional reach of songs, conversion between charts, and region similarity."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.operators.ordering import top_per_group
from hitparade.operators.overlap import count_set_overlaps
from hitparade.schema import SONG_KEYS, TOP_CHART, VIRAL_CHART
from hitparade.sources.scratch import materialize

_LISTING_KEY = ("region", *SONG_KEYS, "chart_date")


def song_regional_reach(entries: DataFrame) -> DataFrame:
    """Return where each song first charted, how many regions it reached, and how quickly.

    ``mean_delay_days`` excludes the first region, and is null if the song charted nowhere else.
    """
    debuts = (
        entries.where(not_null(*_LISTING_KEY))
        .groupBy(*SONG_KEYS, "region")
        .agg(F.min("chart_date").alias("debut"))
        .withColumn(
            "delay",
            F.datediff("debut", F.min("debut").over(Window.partitionBy(*SONG_KEYS))),
        )
    )
    return debuts.groupBy(*SONG_KEYS).agg(
        F.min("debut").alias("first_date"),
        F.min(F.when(F.col("delay") == 0, F.col("region"))).alias("first_region"),
        F.count("*").alias("n_regions"),
        F.count_if(F.col("delay") < 7).alias("n_first_week"),
        F.try_divide(F.sum("delay"), F.count("*") - 1).alias("mean_delay_days"),
    )


def viral_to_top_conversion(entries: DataFrame) -> DataFrame:
    """Count the songs per region that appeared in the viral chart, the top chart or both.

    Lead time is the days from a song's viral chart debut to its top chart debut, and may be negative.
    """

    def first_chart_date(chart: str) -> Column:
        return F.min(F.when(F.col("chart") == chart, F.col("chart_date")))

    viral_debut = F.col("viral_debut")
    top_debut = F.col("top_debut")
    lead_days = F.datediff(top_debut, viral_debut)
    return (
        entries.where(F.col("chart").isin(TOP_CHART, VIRAL_CHART))
        .where(not_null(*_LISTING_KEY))
        .groupBy("region", *SONG_KEYS)
        .agg(
            first_chart_date(VIRAL_CHART).alias("viral_debut"),
            first_chart_date(TOP_CHART).alias("top_debut"),
        )
        .groupBy("region")
        .agg(
            F.count_if(top_debut.isNull()).alias("n_viral_only"),
            F.count_if(viral_debut.isNull()).alias("n_top_only"),
            F.count(lead_days).alias("n_both"),
            F.count_if(lead_days > 0).alias("n_viral_first"),
            F.avg(lead_days).alias("mean_lead_days"),
        )
    )


def region_similarities(
    entries: DataFrame, item_keys: Sequence[str] = SONG_KEYS
) -> DataFrame:
    """Compute Jaccard similarity for each pair of regions that share an item (a song by default).

    Returns ``region``, ``other_region``, ``n_shared`` and ``similarity`` in both directions. Each
    item's region list is collected from distinct rows, so it is bounded by the number of regions.
    Pairs are never materialized: they are pipelined from the final aggregation to the next operator.
    """
    item_regions = (
        entries.where(not_null("region", *item_keys))
        .select("region", *item_keys)
        .distinct()
        .groupBy(*item_keys)
        .agg(F.collect_list("region").alias("sets"))
    )
    item_regions = materialize(item_regions.select("sets"), "items")
    region_sizes = materialize(
        item_regions.select(F.explode("sets")).groupBy("col").count(), "region-sizes"
    )
    union_size = F.col("n_own") + F.col("n_other") - F.col("n_shared")
    directed_pairs = [
        F.struct(F.col(left).alias("region"), F.col(right).alias("other_region"))
        for left, right in permutations(("set", "other_set"))
    ]
    return (
        count_set_overlaps(item_regions)
        .join(region_sizes.toDF("set", "n_own"), "set")
        .join(region_sizes.toDF("other_set", "n_other"), "other_set")
        .withColumn("similarity", F.col("n_shared") / union_size)
        .select(F.inline(F.array(*directed_pairs)), "n_shared", "similarity")
    )


def similar_regions(entries: DataFrame, n: int = 5) -> DataFrame:
    """Return each region's ``n`` most similar regions by song overlap, breaking ties by name."""
    sort_order = [F.desc("similarity"), "other_region"]
    neighbors = top_per_group(region_similarities(entries), "region", sort_order, n)
    return neighbors.select("region", "pos", "other_region", "n_shared", "similarity")
