"""Jobs for per-artist KPIs, the artist collaboration graph and song entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.charts import artists, identity
from hitparade.sources import tables

_NAMES_SQL = """list_distinct(
    [trim(piece, ' ') FOR piece IN string_split(artist, ',') IF trim(piece, ' ') <> ''])"""


def credited_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per artist, splitting joint credits into individual names."""
    return artists.credited_artist_totals(tables.chart_entries(spark, data_dir))


CREDITED_ARTIST_TOTALS_SQL = f"""
WITH credits AS (SELECT *, {_NAMES_SQL} AS names FROM chart_entries)
SELECT artist_name, count(*) AS n_entries, count(*) FILTER (len(names) > 1) AS n_joint,
       count(DISTINCT title) AS songs, count(DISTINCT region) AS regions,
       CAST(sum(streams) AS BIGINT) AS total_streams
FROM (SELECT *, unnest(names) AS artist_name FROM credits) GROUP BY artist_name
"""


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of artists linked by joint credits."""
    return artists.collaboration_groups(tables.chart_entries(spark, data_dir))


COLLABORATION_GROUPS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT artist, unnest({_NAMES_SQL}) AS name FROM (SELECT DISTINCT artist FROM chart_entries)
), links AS (
    SELECT DISTINCT own.name, other.name AS partner
    FROM members AS own JOIN members AS other USING (artist)
), reached AS (
    SELECT name, name AS origin FROM links GROUP BY name HAVING name = min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (name) WHERE partner > origin
)
SELECT name AS artist_name, n_partners, group_name,
       count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT name, min(origin) AS group_name FROM reached GROUP BY name)
JOIN (SELECT name, count(*) - 1 AS n_partners FROM links GROUP BY name) USING (name)
"""


def artist_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's centrality in the collaboration graph."""
    return artists.artist_centrality(tables.chart_entries(spark, data_dir))


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed entries, spelling variants and reissues to a canonical song identity."""
    return identity.song_identity_groups(tables.chart_entries(spark, data_dir))


SONG_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE recordings AS (
    SELECT DISTINCT {'title': title, 'artist': artist} AS song, track_id
    FROM chart_entries WHERE title IS NOT NULL AND artist IS NOT NULL
), reached AS (
    SELECT song, song AS origin FROM recordings
    UNION
    SELECT other.song, origin
    FROM reached JOIN recordings AS own USING (song)
    JOIN recordings AS other ON other.track_id = own.track_id
), grouped AS (
    SELECT song, min(origin) AS first_song FROM reached GROUP BY song
)
SELECT song.title, song.artist, first_song.title AS group_title, first_song.artist AS group_artist,
       count(*) OVER (PARTITION BY first_song) AS group_size
FROM grouped
"""
