"""Maintenance jobs that write the chart table and keep stored tables up to date."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.charts import publishing, repairs
from hitparade.charts.slots import ChartStore
from hitparade.schema import DATA_COLUMNS
from hitparade.sources import tables
from hitparade.sources.scratch import new_scratch_path
from hitparade.streaming.feed import LiveTitleCounts
from hitparade.streaming.replay import replay_table


def deduplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the chart table."""
    entries = tables.chart_entries(spark, data_dir)
    return publishing.deduplicate_entries(
        entries, new_scratch_path(spark, "distinct-entries")
    )


DEDUPLICATE_ENTRIES_SQL = """
SELECT min(entry_id) AS entry_id, * EXCLUDE (entry_id), count(*) AS n_copies
FROM chart_entries GROUP BY ALL
"""


def repair_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned chart table copy: normalise spellings, fill nulls, nullify invalid numbers."""
    entries = tables.chart_entries(spark, data_dir)
    return repairs.repair_entries(entries, new_scratch_path(spark, "repaired-entries"))


def _canonical_spellings_sql(name: str) -> str:
    return rf"""
    SELECT spelling, first_value(spelling) OVER (
        PARTITION BY trim(
            regexp_replace(nfc_normalize(lower(spelling)), '[ \t\r\n]+', ' ', 'g'), ' ')
        ORDER BY n DESC, spelling) AS usual
    FROM (SELECT {name} AS spelling, count(*) AS n FROM chart_entries GROUP BY 1)"""


def _fill_missing_sql(name: str) -> str:
    return f"""coalesce(e.{name}, (
        SELECT d.{name} FROM respelled d
        WHERE e.{name} IS NULL AND d.{name} IS NOT NULL AND d.track_id = e.track_id
              AND d.chart_date - e.chart_date IS NOT NULL
        ORDER BY abs(d.chart_date - e.chart_date), d.chart_date, d.entry_id LIMIT 1)) AS {name}"""


REPAIR_ENTRIES_SQL = f"""
WITH respelled AS (
    SELECT e.* REPLACE (t.usual AS title, r.usual AS region) FROM chart_entries e
    LEFT JOIN ({_canonical_spellings_sql("title")}) t ON t.spelling = e.title
    LEFT JOIN ({_canonical_spellings_sql("region")}) r ON r.spelling = e.region
), repaired AS (
    SELECT * REPLACE ({", ".join(map(_fill_missing_sql, ("title", "artist", "is_explicit")))},
                      CASE WHEN chart_rank >= 1 THEN chart_rank END AS chart_rank,
                      CASE WHEN streams >= 0 THEN streams END AS streams)
    FROM respelled e
)
SELECT r.*, {" + ".join(f"(r.{c} IS DISTINCT FROM e.{c})::BIGINT" for c in DATA_COLUMNS)} n_changes
FROM repaired r JOIN chart_entries e USING (entry_id)
"""


def publish_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart table partitioned by month and return a summary of each partition."""
    entries = tables.chart_entries(spark, data_dir)
    published = publishing.publish_months(
        entries, new_scratch_path(spark, "monthly-entries")
    )
    return publishing.month_summary(published)


PUBLISH_MONTHLY_FOLDERS_SQL = """
SELECT coalesce(strftime(chart_date, '%Y-%m'), 'unknown') AS chart_month, count(*) AS n_rows,
       min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id,
       CAST(sum(streams) AS BIGINT) AS total_streams
FROM chart_entries GROUP BY chart_month
"""


def chart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored chart table, keeping the latest row per chart slot."""
    store = ChartStore(spark, new_scratch_path(spark, "chart-store"))
    store.store(tables.chart_entries(spark, data_dir))
    store.merge(tables.chart_updates(spark, data_dir))
    return store.read()


def _latest_per_slot_sql(table: str, order: str) -> str:
    return f"""
    SELECT {", ".join(DATA_COLUMNS)} FROM {table}
    WHERE COLUMNS(['chart_date', 'region', 'chart', 'chart_rank']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY chart_date, region, chart, chart_rank ORDER BY {order}) = 1"""


CHART_UPSERT_SQL = f"""
WITH stored AS ({_latest_per_slot_sql("chart_entries", "entry_id DESC")}),
     feed AS ({_latest_per_slot_sql("chart_updates", "sent_at DESC, update_id DESC")})
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN feed USING (chart_date, region, chart, chart_rank)
UNION ALL
SELECT feed.*, CASE WHEN stored.chart_rank IS NULL THEN 'inserted'
                    WHEN feed IS NOT DISTINCT FROM stored THEN 'unchanged'
                    ELSE 'updated' END
FROM feed LEFT JOIN stored USING (chart_date, region, chart, chart_rank)
"""


def incremental_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored titles once, then update the counts incrementally for each feed batch."""
    job = LiveTitleCounts(spark, new_scratch_path(spark, "title-counts"))
    job.table.store(tables.chart_entries(spark, data_dir))
    return replay_table(job, tables.chart_updates(spark, data_dir))


INCREMENTAL_TITLE_COUNTS_SQL = f"""
SELECT chart, title, count(*) AS n, CAST(sum(streams) AS BIGINT) AS total_streams
FROM ({CHART_UPSERT_SQL}) WHERE title IS NOT NULL GROUP BY chart, title
"""
