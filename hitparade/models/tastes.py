"""Region segmentation and song recommendations based on chart similarity between regions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.charts.regions import region_similarities, similar_regions
from hitparade.functions.missing import not_null
from hitparade.functions.ranks import valid_rank
from hitparade.operators.components import connected_groups
from hitparade.operators.joins import lookup_join
from hitparade.operators.ordering import top_per_group, with_row_index
from hitparade.schema import SONG_KEYS
from hitparade.sources.scratch import materialize, releases_intermediates

# Time constants for the exponential decay of momentum since a song's debut and since its exit.
_DEBUT_DECAY_DAYS = 14
_EXIT_DECAY_DAYS = 3
_DEFAULT_RANK = 100

# Store momentum as a fixed-point integer so that sums and ties do not depend on summation order.
_MOMENTUM_SCALE = 1e9


@releases_intermediates
def taste_segments(entries: DataFrame) -> DataFrame:
    """Cluster regions by their charted songs and artists, without a preset number of clusters.

    A region is linked to its nearest neighbour, and to any region whose similarity to it is well
    above the median for both. Each row has the ``segment`` (named after its first region), its
    size, and the region's mean similarity to the regions inside and outside it, from 0 to 1.
    """
    listings = entries.where(not_null("region")).select("region", *SONG_KEYS).distinct()
    listings = materialize(listings, "listings")

    # Materialize the similarities: they are expensive and feed both the edges and the final means.
    pairs = materialize(
        region_similarities(listings, SONG_KEYS)
        .union(region_similarities(listings, ["artist"]))
        .groupBy("region", "other_region")
        .agg((F.sum("similarity") / 2).alias("similarity")),
        "similarities",
    )
    regions = listings.select(F.col("region").alias("node")).distinct()
    segments = connected_groups(regions, _build_region_edges(pairs)).toDF(
        "region", "segment", "segment_size"
    )
    segments = materialize(segments, "segments")

    same_segment = F.col("segment") == F.col("other_segment")
    other_segments = segments.select("region", "segment").toDF(
        "other_region", "other_segment"
    )
    n_regions = segments.count()

    def mean_similarity(condition: Column, n_pairs: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("similarity")).otherwise(0.0)), n_pairs
        )

    return (
        segments.join(pairs.join(other_segments, "other_region"), "region", "left")
        .groupBy("region", "segment", "segment_size")
        .agg(
            mean_similarity(same_segment, F.col("segment_size") - 1).alias(
                "similarity_inside"
            ),
            mean_similarity(~same_segment, n_regions - F.col("segment_size")).alias(
                "similarity_outside"
            ),
        )
    )


def _build_region_edges(pairs: DataFrame) -> DataFrame:
    """Build edges between nearest neighbours and between mutually close regions.

    Requiring mutual closeness prevents a tiny region from bridging two segments.
    """
    similarity = F.col("similarity")
    window = Window.partitionBy("region")
    threshold = (F.median(similarity).over(window) + F.max(similarity).over(window)) / 2
    is_nearest = (
        F.row_number().over(window.orderBy(similarity.desc(), "other_region")) == 1
    )
    return (
        pairs.withColumns(
            {"is_nearest": is_nearest, "is_close": similarity >= threshold}
        )
        .groupBy(
            F.least("region", "other_region").alias("a"),
            F.greatest("region", "other_region").alias("b"),
        )
        .agg((F.bool_or("is_nearest") | F.bool_and("is_close")).alias("is_linked"))
        .where("is_linked")
    )


def suggest_songs(
    entries: DataFrame, start: date, n: int = 10, n_neighbours: int = 10
) -> DataFrame:
    """Recommend the ``n`` songs most likely to debut in each region on or after ``start``.

    Uses a nearest-neighbour model trained on rows before ``start``. A song has high momentum where
    it debuted recently, charted recently and ranked highly. Its score is its similarity-weighted
    momentum in the most similar regions. Ties, including at 0, are broken by its total momentum
    across all regions.
    """
    history = entries.where(F.col("chart_date") < start).where(
        not_null("region", *SONG_KEYS)
    )
    listings = materialize(
        history.groupBy("region", *SONG_KEYS).agg(_momentum(start)), "listings"
    )
    song_totals = listings.groupBy(*SONG_KEYS).agg(F.sum("momentum").alias("overall"))
    songs = with_row_index(song_totals, [F.desc("overall"), *SONG_KEYS], "song").drop(
        "overall"
    )
    charted = lookup_join(listings, songs, SONG_KEYS).select(
        "region", "song", "momentum"
    )

    weighted_momentum = F.ceil(F.col("momentum") * F.col("similarity") ** 2).alias(
        "score"
    )
    neighbour_scores = (
        charted.where(F.col("momentum") > 0)
        .withColumnRenamed("region", "other_region")
        .join(similar_regions(listings, n_neighbours), "other_region")
        .select("region", "song", weighted_momentum)
    )
    candidates = (
        neighbour_scores.union(
            _uncharted_candidates(charted, n).withColumn("score", F.lit(0))
        )
        .groupBy("region", "song")
        .agg(F.sum("score").alias("score"))
        .join(charted, ["region", "song"], "left_anti")
    )
    top_candidates = top_per_group(candidates, "region", [F.desc("score"), "song"], n)
    return top_candidates.join(songs, "song").select("region", "pos", *SONG_KEYS)


def _momentum(as_of_date: date) -> Column:
    decay = (
        F.datediff(F.lit(as_of_date), F.min("chart_date")) / _DEBUT_DECAY_DAYS
        + F.datediff(F.lit(as_of_date), F.max("chart_date")) / _EXIT_DECAY_DAYS
    )
    best_rank = F.coalesce(F.min(valid_rank()), F.lit(_DEFAULT_RANK))
    return F.floor(_MOMENTUM_SCALE * F.exp(-decay) / F.sqrt(best_rank)).alias(
        "momentum"
    )


def _uncharted_candidates(charted: DataFrame, n: int) -> DataFrame:
    """Return a small superset of each region's ``n`` lowest uncharted song indices.

    These lie in the first ``n`` gaps between its charted indices, within ``n`` of a gap's start.
    Searching only there avoids a cross join of regions and songs.
    """
    possible_start = F.explode(F.array(F.lit(0), F.col("song") + 1)).alias("song")
    starts = charted.select("region", possible_start).distinct()
    gaps = starts.join(charted, ["region", "song"], "left_anti")
    song_indices = F.explode(F.sequence("song", F.col("song") + (n - 1))).alias("song")
    return top_per_group(gaps, "region", "song", n).select("region", song_indices)
