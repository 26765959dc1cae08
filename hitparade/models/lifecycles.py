"""Clustering of songs by chart lifecycle, from short-lived entries to long-running hits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.schema import SONG_KEYS, TOP_CHART
from hitparade.sources.scratch import checkpoint, materialize

_SERIES_KEYS = ("region", *SONG_KEYS)

# k-means samples its initial centroids per partition, so fixed partitioning makes it reproducible.
_SHAPE_PARTITIONS = 8


def cluster_song_shapes(
    entries: DataFrame, n_clusters: int = 5, n_weeks: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster songs by lifecycle shape: days in a top chart in each of their first ``n_weeks``.

    Songs too recent to have that much history are excluded. Clusters are numbered from the
    shortest lifecycle to the longest.
    """
    week_cols = [f"week{week}" for week in range(n_weeks)]
    lifecycles = materialize(_summarize_lifecycles(entries, week_cols), "song-lives")
    last_day = lifecycles.agg(F.max(F.unix_date("last_date"))).first()[0] or 0
    fully_observed = lifecycles.where(
        F.unix_date("debut_date") + (7 * n_weeks - 1) <= last_day
    )
    centroids = _fit_centroids(fully_observed, week_cols, n_clusters, seed)
    return fully_observed.select(
        *_SERIES_KEYS,
        "debut_date",
        sum(map(F.col, week_cols)).cast("bigint").alias("n_days"),
        _nearest_centroid(centroids, week_cols).alias("cluster"),
    )


def _summarize_lifecycles(entries: DataFrame, week_cols: list[str]) -> DataFrame:
    """Compute the first date, last date and days charted in each early week, per song and region.

    Distinct dates, bounded by the calendar, are aggregated map-side before the single shuffle.
    """
    week_indices = F.transform(
        "dates", lambda date: F.floor(F.datediff(date, "debut_date") / 7)
    )
    return (
        entries.where(
            (F.col("chart") == TOP_CHART) & not_null(*_SERIES_KEYS, "chart_date")
        )
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.min("chart_date").alias("debut_date"),
            F.max("chart_date").alias("last_date"),
            F.collect_set("chart_date").alias("dates"),
        )
        .withColumn("listed", week_indices)
        .withColumns(
            {
                name: F.size("listed") - F.size(F.array_remove("listed", week))
                for week, name in enumerate(week_cols)
            }
        )
        .drop("dates", "listed")
    )


def _fit_centroids(
    lifecycles: DataFrame, week_cols: list[str], n_clusters: int, seed: int
) -> list[list[float]]:
    """Fit weighted k-means on the distinct shapes, whose count is bounded at any data size."""
    shapes = (
        lifecycles.groupBy(*week_cols)
        .count()
        .repartition(_SHAPE_PARTITIONS, *week_cols)
    )
    shapes = checkpoint(shapes.sortWithinPartitions(*week_cols))
    first_shapes = shapes.select(*week_cols).take(n_clusters + 1)
    if len(first_shapes) <= n_clusters:
        centroids = [list(shape) for shape in first_shapes]
    else:
        train_df = shapes.select(
            array_to_vector(F.array(*week_cols)).alias("features"), "count"
        )
        model = KMeans(k=n_clusters, weightCol="count", seed=seed, tol=0.01).fit(
            train_df
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))


def _nearest_centroid(centroids: list[list[float]], week_cols: list[str]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(week) - days) ** 2
            for week, days in zip(week_cols, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)) - 1
