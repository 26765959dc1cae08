"""Streaming jobs, each backfilled from a stored table with restarts during the replay."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.plans.dashboard import TILES_SQL
from hitparade.plans.loading import LOADED_SQL
from hitparade.plans.quality import CELLS_SQL
from hitparade.schema import DATA_COLUMNS
from hitparade.sources import tables
from hitparade.sources.scratch import new_scratch_path
from hitparade.streaming.feed import CurrentCharts, HitFeed
from hitparade.streaming.ingest import CsvIngest
from hitparade.streaming.replay import replay_csv_files, replay_table
from hitparade.streaming.rolling import LiveRollingMean
from hitparade.streaming.totals import (
    DailyTotals,
    LiveTiles,
    MissingValueMonitor,
    WeeklyTitleCounts,
)

_MESSAGES_SQL = """(
    SELECT DISTINCT ON (update_id) *, CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_date
    FROM chart_updates)"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each chart file exactly once as it arrives in the input directory."""
    job = CsvIngest(spark, new_scratch_path(spark, "csv-ingest"))
    return replay_csv_files(job, tables.chart_csv(spark, data_dir))


STREAM_CSV_INGEST_SQL = f"""{LOADED_SQL}
SELECT file_name, {", ".join(DATA_COLUMNS)} FROM typed WHERE status = 'loaded'
"""


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain exact dashboard KPIs from the update feed."""
    job = LiveTiles(spark, new_scratch_path(spark, "live-tiles"))
    return replay_table(job, tables.chart_updates(spark, data_dir))


STREAM_KPIS_SQL = f"SELECT count(*) AS n_messages, {TILES_SQL} FROM {_MESSAGES_SQL}"


def stream_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly title counts per chart as entries arrive."""
    job = WeeklyTitleCounts(spark, new_scratch_path(spark, "weekly-titles"))
    entries_df = tables.chart_entries(spark, data_dir)
    return replay_table(job, entries_df.select("chart_date", "chart", "title"))


STREAM_TITLE_COUNTS_SQL = """
SELECT CAST(date_trunc('week', chart_date) AS DATE) AS week_start, chart, title, count(*) AS n
FROM chart_entries WHERE COLUMNS(['chart_date', 'chart', 'title']) IS NOT NULL GROUP BY ALL
"""


def stream_hit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each message with more than two million streams exactly once."""
    job = HitFeed(spark, new_scratch_path(spark, "hit-feed"))
    return replay_table(job, tables.chart_updates(spark, data_dir))


STREAM_HIT_FEED_SQL = f"""
SELECT * EXCLUDE (sent_at, sent_date) FROM {_MESSAGES_SQL} WHERE streams > 2000000
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum streams by region and chart date, counting but not summing messages over a week late."""
    job = DailyTotals(spark, new_scratch_path(spark, "daily-totals"))
    return replay_table(job, tables.chart_updates(spark, data_dir))


STREAM_DAILY_TOTALS_SQL = f"""
SELECT region, chart_date, count(*) FILTER (sent_date - chart_date <= 7) AS n_on_time,
       count(*) FILTER (sent_date - chart_date > 7) AS n_late,
       CAST(sum(streams) FILTER (sent_date - chart_date <= 7) AS BIGINT) AS total_streams
FROM {_MESSAGES_SQL} WHERE region IS NOT NULL AND chart_date IS NOT NULL GROUP BY ALL
"""


def stream_missing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's missing value counts by column and sent date."""
    job = MissingValueMonitor(spark, new_scratch_path(spark, "missing-monitor"))
    return replay_table(job, tables.chart_updates(spark, data_dir))


STREAM_MISSING_MONITOR_SQL = f"""
SELECT sent_date, column_name, count(*) AS n_messages, count(*) - count(value_text) AS n_missing
FROM (SELECT sent_date, {CELLS_SQL} FROM {_MESSAGES_SQL}) GROUP BY ALL
"""


def stream_current_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each region's latest charts, with corrections applied."""
    job = CurrentCharts(spark, new_scratch_path(spark, "current-charts"))
    return replay_table(job, tables.chart_updates(spark, data_dir))


STREAM_CURRENT_CHARTS_SQL = """
SELECT region, chart, chart_rank, chart_date, update_id, title, artist, streams
FROM chart_updates WHERE COLUMNS(['chart_date', 'region', 'chart', 'chart_rank']) IS NOT NULL
QUALIFY chart_date = max(chart_date) OVER (PARTITION BY region, chart)
    AND row_number() OVER (PARTITION BY region, chart, chart_date, chart_rank
                           ORDER BY sent_at DESC, update_id DESC) = 1
"""


def stream_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a seven-row rolling mean per user as points arrive out of order."""
    job = LiveRollingMean(spark, new_scratch_path(spark, "live-means"))
    return replay_table(job, tables.series_points(spark, data_dir))


STREAM_ROLLING_MEAN_SQL = """
WITH cells AS (
    SELECT user_name, step, sum(reading) FILTER (isfinite(reading)) AS reading
    FROM series_points WHERE user_name IS NOT NULL AND step IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN count(reading) OVER last_seven = 7
               THEN avg(reading) OVER last_seven END AS smoothed
FROM cells WINDOW last_seven AS (PARTITION BY user_name ORDER BY step ROWS 6 PRECEDING)
"""
