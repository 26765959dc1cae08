"""Entity resolution for spelling variants, shared titles and renames that distort song counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.missing import not_null
from hitparade.functions.text import spelling_key
from hitparade.operators.components import connected_groups
from hitparade.operators.frequencies import group_value_counts
from hitparade.operators.joins import lookup_join
from hitparade.schema import SONG_KEYS
from hitparade.sources.scratch import materialize, releases_intermediates


def _most_frequent(column: str) -> Column:
    """Aggregate to the value with the largest ``n``, breaking ties by smallest value."""
    return F.min_by(column, F.struct(-F.col("n"), column))


def find_spelling_variants(entries: DataFrame, column: str = "title") -> DataFrame:
    """Find values of ``column`` that differ only in case, whitespace or Unicode normalization.

    Returns each variant with its row count, the number of variants in its group, and the most
    frequent variant (``usual_<column>``).
    """
    spellings = group_value_counts(entries, [], column).withColumn(
        "key", spelling_key(column)
    )
    spellings = materialize(spellings, "spellings")
    canonical_col = f"usual_{column}"
    variant_groups = (
        spellings.groupBy("key")
        .agg(
            F.count("*").alias("n_spellings"),
            _most_frequent(column).alias(canonical_col),
        )
        .where(F.col("n_spellings") > 1)
    )
    return lookup_join(spellings, variant_groups, "key", "inner").select(
        column, F.col("n").alias("n_rows"), "n_spellings", canonical_col
    )


def find_shared_titles(entries: DataFrame) -> DataFrame:
    """Find titles used by multiple artists, along with each title's most frequent artist."""
    return (
        group_value_counts(entries, "title", "artist")
        .groupBy("title")
        .agg(
            F.count("*").alias("n_artists"),
            F.sum("n").alias("n_rows"),
            _most_frequent("artist").alias("main_artist"),
            F.max("n").alias("main_rows"),
        )
        .where(F.col("n_artists") > 1)
    )


@releases_intermediates
def song_identity_groups(entries: DataFrame) -> DataFrame:
    """Group songs, keyed by title and artist, into connected components via shared track ids.

    A component is labeled by the song that sorts first. Each song is linked only to the first song
    with the same track id, which yields the same components as linking all pairs.
    """
    recordings = materialize(
        entries.where(not_null(*SONG_KEYS))
        .select(*SONG_KEYS, "track_id")
        .distinct()
        .select(F.struct(*SONG_KEYS).alias("song"), "track_id"),
        "recordings",
    )
    canonical_songs = (
        recordings.groupBy("track_id")
        .agg(F.min("song").alias("first_song"), F.count("*").alias("n_songs"))
        .where(F.col("n_songs") > 1)
    )
    edges = lookup_join(recordings, canonical_songs, "track_id", "inner").select(
        F.col("song").alias("a"), F.col("first_song").alias("b")
    )
    songs = recordings.select(F.col("song").alias("node")).distinct()
    return connected_groups(songs, edges).select(
        "node.title",
        "node.artist",
        F.col("group.title").alias("group_title"),
        F.col("group.artist").alias("group_artist"),
        "group_size",
    )
