"""Data quality jobs that check the chart table and its feed before they reach a dashboard."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.charts import editions, identity
from hitparade.operators import distribution, profile
from hitparade.schema import DATA_COLUMNS
from hitparade.sources import tables

# Unpivots the nine data columns into (``column_name``, ``value_text``) rows.
CELLS_SQL = f"""unnest({list(DATA_COLUMNS)}) AS column_name,
    unnest([{", ".join(f"CAST({name} AS VARCHAR)" for name in DATA_COLUMNS)}]) AS value_text"""


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of null columns."""
    return profile.missing_patterns(tables.read_chart_data(spark, data_dir))


MISSING_PATTERNS_SQL = f"""
SELECT concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in DATA_COLUMNS)})
           AS pattern,
       {" + ".join(f"CAST({name} IS NULL AS BIGINT)" for name in DATA_COLUMNS)} AS n_columns,
       count(*) AS n_rows
FROM chart_entries GROUP BY ALL
"""


def missing_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null count and null rate by region and chart."""
    return profile.missing_by_group(
        tables.read_chart_data(spark, data_dir), ["region", "chart"]
    )


MISSING_BY_SOURCE_SQL = f"""
SELECT region, chart, column_name, count(*) AS n_rows, count(*) - count(value_text) AS n_missing,
       n_missing / n_rows AS missing_share
FROM (SELECT region, chart, {CELLS_SQL} FROM chart_entries)
GROUP BY region, chart, column_name
"""


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each data column's ten most frequent values."""
    return profile.column_top_values(tables.read_chart_data(spark, data_dir))


COLUMN_TOP_VALUES_SQL = f"""
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS pos,
       value_text, count(*) AS n
FROM (SELECT {CELLS_SQL} FROM chart_entries) WHERE value_text IS NOT NULL
GROUP BY column_name, value_text QUALIFY pos <= 10
"""


def streams_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of streams per chart type, including exact quartiles."""
    return distribution.describe(
        tables.chart_entries(spark, data_dir), "chart", "streams"
    )


STREAMS_SUMMARY_SQL = """
SELECT chart, count(streams) AS n, count(*) - count(streams) AS n_missing,
       min(streams) AS min_streams, max(streams) AS max_streams, avg(streams) AS mean_streams,
       stddev_samp(streams) AS stddev_streams, quantile_cont(streams, 0.25) AS p25,
       quantile_cont(streams, 0.5) AS p50, quantile_cont(streams, 0.75) AS p75
FROM chart_entries WHERE chart IS NOT NULL GROUP BY chart
"""


def feed_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the deduplicated feed and the stored table before ingestion."""
    updates = tables.chart_updates(spark, data_dir).distinct()
    return profile.profile_drift(tables.read_chart_data(spark, data_dir), updates)


FEED_PROFILE_DRIFT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name,
       (SELECT avg(CAST({name} IS NULL AS INTEGER)) FROM chart_entries) AS stored_missing_share,
       avg(CAST({name} IS NULL AS INTEGER)) AS feed_missing_share,
       count(DISTINCT {name}) AS feed_distinct,
       (SELECT count(DISTINCT {name}) FROM chart_updates ANTI JOIN chart_entries USING ({name}))
           AS feed_unseen
FROM (SELECT DISTINCT ON (update_id) * FROM chart_updates)""" for name in DATA_COLUMNS)


def edition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every daily chart for missing, duplicate or invalid ranks and negative streams."""
    return editions.audit_editions(tables.chart_entries(spark, data_dir))


EDITION_AUDIT_SQL = """
SELECT chart_date, region, chart, count(*) AS n_rows, count(*) - count(place) AS n_bad_ranks,
       count(place) - count(DISTINCT place) AS n_repeats,
       coalesce(max(place) - count(DISTINCT place), 0) AS n_absent,
       count(*) FILTER (streams < 0) AS n_negative,
       greatest(n_bad_ranks, n_repeats, n_absent, n_negative) = 0 AS is_valid
FROM (SELECT *, CASE WHEN chart_rank >= 1 THEN chart_rank END AS place FROM chart_entries)
WHERE COLUMNS(['chart_date', 'region', 'chart']) IS NOT NULL
GROUP BY chart_date, region, chart
"""


def missing_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a region's chart is missing."""
    return editions.missing_editions(tables.chart_entries(spark, data_dir))


MISSING_EDITIONS_SQL = """
SELECT region, chart,
       lag(chart_date) OVER (PARTITION BY region, chart ORDER BY chart_date) + 1 AS gap_start,
       chart_date - 1 AS gap_end, chart_date - gap_start AS n_days
FROM (SELECT DISTINCT region, chart, chart_date FROM chart_entries)
WHERE COLUMNS(*) IS NOT NULL QUALIFY n_days > 0
"""


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same title, which inflate the song count."""
    return identity.find_spelling_variants(
        tables.chart_entries(spark, data_dir), "title"
    )


TITLE_VARIANTS_SQL = r"""
SELECT title, n_rows, count(*) OVER spellings AS n_spellings,
       first_value(title) OVER (spellings ORDER BY n_rows DESC, title) AS usual_title
FROM (SELECT title, count(*) AS n_rows FROM chart_entries WHERE title IS NOT NULL GROUP BY title)
WINDOW spellings AS (
    PARTITION BY trim(regexp_replace(nfc_normalize(lower(title)), '[ \t\r\n]+', ' ', 'g'), ' '))
QUALIFY n_spellings > 1
"""


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple artists, which the song count treats as a single song."""
    return identity.find_shared_titles(tables.chart_entries(spark, data_dir))


SHARED_TITLES_SQL = """
SELECT title, count(*) AS n_artists, CAST(sum(n) AS BIGINT) AS n_rows,
       first(artist ORDER BY n DESC, artist) AS main_artist, max(n) AS main_rows
FROM (SELECT title, artist, count(*) AS n FROM chart_entries GROUP BY title, artist)
WHERE COLUMNS(*) IS NOT NULL GROUP BY title HAVING count(*) > 1
"""
