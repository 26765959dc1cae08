"""Per-artist metrics and the collaboration graph. A credit is a comma-separated list of artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.functions.text import split_artist_credit
from hitparade.operators.components import connected_groups
from hitparade.operators.pagerank import pagerank
from hitparade.operators.partners import PartnerGraph
from hitparade.sources.scratch import materialize, releases_intermediates


def credited_artist_totals(entries: DataFrame) -> DataFrame:
    """Compute KPIs per artist. Each entry is attributed in full to every credited artist."""
    # With a plain explode, Spark would push down a filter on the names and split every entry's credit.
    return (
        entries.where(not_null("artist"))
        .groupBy("artist", "title", "region")
        .agg(F.count("*").alias("n"), F.sum("streams").alias("streams"))
        .withColumn("names", split_artist_credit("artist"))
        .withColumn("n_joint", F.when(F.size("names") > 1, F.col("n")).otherwise(0))
        .withColumn("artist_name", F.explode_outer("names"))
        .where(not_null("artist_name"))
        .groupBy("artist_name")
        .agg(
            F.sum("n").alias("n_entries"),
            F.sum("n_joint").alias("n_joint"),
            F.count_distinct("title").alias("songs"),
            F.count_distinct("region").alias("regions"),
            F.sum("streams").alias("total_streams"),
        )
    )


def _split_credits(entries: DataFrame) -> DataFrame:
    """Split each distinct credit into an array of artist names (``nodes``)."""
    credits = entries.where(not_null("artist")).select("artist").distinct()
    return credits.select(split_artist_credit("artist").alias("nodes"))


@releases_intermediates
def collaboration_groups(entries: DataFrame) -> DataFrame:
    """Return each artist's collaborator count and connected component in the collaboration graph.

    A component is labeled by the name that sorts first. An isolated artist is its own component.
    """
    credits = materialize(_split_credits(entries), "credits")
    edges = credits.withColumn("a", F.get("nodes", 0)).select(
        "a", F.explode("nodes").alias("b")
    )
    artists = PartnerGraph.of(credits).nodes
    return connected_groups(artists, edges).select(
        F.col("node").alias("artist_name"),
        "n_partners",
        F.col("group").alias("group_name"),
        "group_size",
    )


@releases_intermediates
def artist_centrality(entries: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph. The scores sum to 1."""
    graph = PartnerGraph.of(_split_credits(entries))
    return pagerank(graph, damping).withColumnRenamed("node", "artist_name")
