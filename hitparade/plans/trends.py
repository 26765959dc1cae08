"""Jobs that analyse song trends across charts, regions and time."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.charts import histories, regions, songs
from hitparade.sources import tables

_LISTED_SQL = """(FROM chart_entries
      WHERE COLUMNS(['region', 'title', 'artist', 'chart_date']) IS NOT NULL)"""

_DAILY_STREAMS_SQL = f"""(
    SELECT region, title, artist, chart_date, max(streams) AS streams
    FROM {_LISTED_SQL} WHERE streams IS NOT NULL GROUP BY ALL)"""


def monthly_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most streamed songs per region and month."""
    return songs.monthly_top_songs(tables.chart_entries(spark, data_dir))


MONTHLY_TOP_SONGS_SQL = f"""
WITH months AS (
    SELECT region, CAST(date_trunc('month', chart_date) AS DATE) AS chart_month, title, artist,
           CAST(sum(streams) AS BIGINT) AS total_streams, count(*) AS n_days
    FROM {_DAILY_STREAMS_SQL} GROUP BY ALL
)
SELECT region, chart_month, row_number() OVER (
           PARTITION BY region, chart_month ORDER BY total_streams DESC, title, artist) AS pos,
       title, artist, total_streams, n_days
FROM months QUALIFY pos <= 10
"""


def hit_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the songs that exceeded two million streams in a day."""
    return songs.hit_songs(tables.chart_entries(spark, data_dir))


HIT_SONGS_SQL = f"""
SELECT title, artist, count(DISTINCT (region, chart_date)) AS n_hit_days,
       count(DISTINCT region) AS n_regions, min(chart_date) AS first_date,
       max(chart_date) AS last_date, max(streams) AS peak_streams,
       first(chart_date ORDER BY streams DESC, chart_date) AS peak_date,
       first(region ORDER BY streams DESC, chart_date, region) AS peak_region
FROM {_LISTED_SQL} WHERE streams > 2000000 GROUP BY title, artist
"""


def chart_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each song's day-over-day rank change, including new entries and re-entries."""
    return songs.chart_movements(tables.chart_entries(spark, data_dir))


CHART_MOVEMENTS_SQL = f"""
WITH places AS (
    SELECT region, chart, chart_date, title, artist, min(chart_rank) AS chart_rank
    FROM {_LISTED_SQL} WHERE chart IS NOT NULL AND chart_rank >= 1 GROUP BY ALL
), day_before AS (
    SELECT region, chart, chart_date + 1 AS chart_date, title, artist, chart_rank AS previous_rank
    FROM places
)
SELECT *, CASE WHEN chart_rank < previous_rank THEN 'up'
               WHEN chart_rank > previous_rank THEN 'down'
               WHEN chart_rank = previous_rank THEN 'same'
               WHEN chart_date = min(chart_date) OVER (PARTITION BY region, chart, title, artist)
                   THEN 'new'
               ELSE 'return' END AS movement
FROM places LEFT JOIN day_before USING (region, chart, chart_date, title, artist)
"""


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's runs of consecutive chart editions."""
    return songs.chart_runs(tables.chart_entries(spark, data_dir))


CHART_RUNS_SQL = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY region, chart ORDER BY chart_date)
              - dense_rank() OVER (PARTITION BY region, chart, title, artist ORDER BY chart_date)
              AS run
    FROM {_LISTED_SQL} WHERE chart IS NOT NULL
)
SELECT region, chart, title, artist, min(chart_date) AS start_date, max(chart_date) AS end_date,
       count(DISTINCT chart_date) AS n_editions,
       min(chart_rank) FILTER (chart_rank >= 1) AS best_rank
FROM numbered GROUP BY region, chart, title, artist, run
"""


def song_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each song charted first and how quickly it reached other regions."""
    return regions.song_regional_reach(tables.chart_entries(spark, data_dir))


SONG_SPREAD_SQL = f"""
WITH debuts AS (
    SELECT title, artist, region, min(chart_date) AS debut,
           debut - min(debut) OVER song AS delay,
           row_number() OVER (song ORDER BY debut, region) AS pos
    FROM {_LISTED_SQL} GROUP BY title, artist, region
    WINDOW song AS (PARTITION BY title, artist)
)
SELECT title, artist, min(debut) AS first_date, min(region) FILTER (pos = 1) AS first_region,
       count(*) AS n_regions, count(*) FILTER (delay <= 6) AS n_first_week,
       avg(delay) FILTER (pos > 1) AS mean_delay_days
FROM debuts GROUP BY title, artist
"""


def viral_to_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per region how many viral songs also reach the top chart, and the mean lead time."""
    return regions.viral_to_top_conversion(tables.chart_entries(spark, data_dir))


VIRAL_TO_TOP_SQL = f"""
WITH debuts AS (
    SELECT region, min(chart_date) FILTER (chart = 'viral') AS viral_debut,
           min(chart_date) FILTER (chart = 'top') AS top_debut
    FROM {_LISTED_SQL} WHERE chart IN ('top', 'viral') GROUP BY region, title, artist
)
SELECT region, count(*) FILTER (top_debut IS NULL) AS n_viral_only,
       count(*) FILTER (viral_debut IS NULL) AS n_top_only,
       count(top_debut - viral_debut) AS n_both,
       count(*) FILTER (viral_debut < top_debut) AS n_viral_first,
       avg(top_debut - viral_debut) AS mean_lead_days
FROM debuts GROUP BY region
"""


def similar_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's five most similar regions by Jaccard similarity of their songs."""
    return regions.similar_regions(tables.chart_entries(spark, data_dir))


SIMILAR_REGIONS_SQL = """
WITH songs AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS n_songs
    FROM (SELECT DISTINCT region, title, artist FROM chart_entries) WHERE COLUMNS(*) IS NOT NULL
), pairs AS (
    SELECT own.region, other.region AS other_region, count(*) AS n_shared,
           count(*) / (own.n_songs + other.n_songs - count(*)) AS similarity
    FROM songs AS own JOIN songs AS other USING (title, artist)
    WHERE own.region <> other.region
    GROUP BY own.region, other.region, own.n_songs, other.n_songs
)
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY similarity DESC, other_region) AS pos,
       other_region, n_shared, similarity
FROM pairs QUALIFY pos <= 5
"""


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the featured title's daily history, with smoothed streams."""
    return histories.title_history(tables.chart_entries(spark, data_dir))


TITLE_HISTORY_SQL = """
WITH days AS (
    SELECT chart_date, count(*) AS n_entries, count(DISTINCT region) AS n_regions,
           min(chart_rank) FILTER (chart_rank >= 1) AS best_rank,
           CAST(sum(streams) AS BIGINT) AS total_streams
    FROM chart_entries WHERE title = 'Starboy' AND chart_date IS NOT NULL GROUP BY chart_date
)
SELECT *, CASE WHEN count(total_streams) OVER last_seven = 7
               THEN avg(total_streams) OVER last_seven END AS smoothed_streams
FROM days WINDOW last_seven AS (ORDER BY chart_date ROWS 6 PRECEDING)
"""


def region_streams_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily streams on a date spine, with a seven-day rolling mean."""
    return histories.region_streams_smoothed(tables.chart_entries(spark, data_dir))


REGION_STREAMS_SMOOTHED_SQL = """
WITH days AS (
    SELECT region, chart_date, CAST(sum(streams) AS BIGINT) AS total_streams
    FROM chart_entries WHERE region IS NOT NULL AND chart_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT region,
           CAST(unnest(generate_series(min(chart_date), max(chart_date), INTERVAL 1 DAY)) AS DATE)
               AS chart_date
    FROM days GROUP BY region
)
SELECT *, CASE WHEN count(total_streams) OVER last_seven = 7
               THEN avg(total_streams) OVER last_seven END AS smoothed_streams
FROM calendar LEFT JOIN days USING (region, chart_date)
WINDOW last_seven AS (PARTITION BY region ORDER BY chart_date ROWS 6 PRECEDING)
"""


def song_streams_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling mean of daily streams per song and region over seven chart days."""
    return histories.song_streams_smoothed(tables.chart_entries(spark, data_dir))


SONG_STREAMS_SMOOTHED_SQL = f"""
SELECT *, avg(streams) OVER last_seven AS smoothed_streams
FROM {_DAILY_STREAMS_SQL}
WINDOW last_seven AS (PARTITION BY region, title, artist ORDER BY chart_date ROWS 6 PRECEDING)
QUALIFY count(*) OVER last_seven = 7
"""
