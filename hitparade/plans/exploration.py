"""Exploratory data analysis jobs: shape, profiling, filters, frequencies and previews."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.charts.exploration import (
    read_findings,
    build_report_sections,
    write_report,
)
from hitparade.operators import filters, frequencies, ordering, profile
from hitparade.plans.loading import LOADED_SQL, ROW_INDEX_SQL, restore_csv_archive
from hitparade.schema import (
    CHART_DATA_SCHEMA,
    FEATURED_TITLE,
    HIT_STREAMS_THRESHOLD,
    USER_SERIES_SCHEMA,
)
from hitparade.sources import tables
from hitparade.sources.csv_loader import load_charts
from hitparade.sources.scratch import new_scratch_path, temporary_tables


def _run_exploration(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    with temporary_tables(spark):
        return write_report(
            build_report_sections(
                load_charts(spark, restore_csv_archive(spark, data_dir))
            ),
            folder,
        )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report from a single CSV load and return row counts per section."""
    return _run_exploration(spark, data_dir, new_scratch_path(spark, "exploration"))


EXPLORATION_REPORT_SQL = f"""{LOADED_SQL}
SELECT 'shape' AS section, CAST(1 AS BIGINT) AS n_rows
UNION ALL SELECT 'above', count(*) FROM loaded WHERE streams > 2000000
UNION ALL SELECT unnest(['profile', 'missing']), 9
UNION ALL SELECT 'title_counts', count(DISTINCT (chart, title)) FROM loaded
          WHERE chart IS NOT NULL AND title IS NOT NULL
UNION ALL SELECT 'lookup', count(*) FROM loaded WHERE title = 'Starboy'
UNION ALL SELECT 'row_counts', count(*)
          FROM (SELECT DISTINCT * FROM loaded WHERE COLUMNS(*) IS NOT NULL)
UNION ALL SELECT unnest(['head', 'tail']), least(count(*), 5) FROM loaded
"""


def exploration_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report and return its rows and frequencies with their positions."""
    folder = new_scratch_path(spark, "exploration")
    _run_exploration(spark, data_dir, folder)
    return read_findings(spark, folder)


EXPLORATION_FINDINGS_SQL = f"""
WITH indexed AS MATERIALIZED ({ROW_INDEX_SQL}), picked AS (
    SELECT 'above' AS section, * FROM indexed WHERE streams > 2000000
    UNION ALL SELECT 'lookup', * FROM indexed WHERE title = 'Starboy'
    UNION ALL (SELECT 'head', * FROM indexed ORDER BY row_idx LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM indexed ORDER BY row_idx DESC LIMIT 5)
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY row_idx) AS pos,
       * EXCLUDE (section)
FROM picked
UNION ALL BY NAME
SELECT 'title_counts' AS section, chart, title, count(*) AS n,
       row_number() OVER (PARTITION BY chart ORDER BY count(*) DESC, title) AS pos
FROM indexed WHERE chart IS NOT NULL AND title IS NOT NULL GROUP BY chart, title
UNION ALL BY NAME
SELECT 'row_counts' AS section, *, row_number() OVER (
    PARTITION BY title
    ORDER BY n DESC, chart_rank, chart_date, artist, track_id, region, chart, is_explicit, streams
) AS pos
FROM (SELECT * EXCLUDE (row_idx), count(*) AS n
      FROM indexed WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chart table's rows and data columns."""
    return profile.table_shape(tables.read_chart_data(spark, data_dir))


TABLE_SHAPE_SQL = (
    "SELECT count(*) AS n_rows, CAST(9 AS BIGINT) AS n_cols FROM chart_entries"
)


def _summarize_both_tables(
    spark: SparkSession, data_dir: str, summary: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
        return summary(df).select(F.lit(table_name).alias("table_name"), "*")

    chart_summary_df = summarize_table(
        "chart_entries", tables.read_chart_data(spark, data_dir)
    )
    return chart_summary_df.union(
        summarize_table("user_series", tables.user_series(spark, data_dir).drop("step"))
    )


_PRESENCE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, CAST({ordinal} AS BIGINT) AS ordinal,
           '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS dtype,
           count({value_template.format(field.name)}) AS non_null, count(*) AS n_rows
    FROM {table}"""
    for table, fields, value_template in (
        ("chart_entries", CHART_DATA_SCHEMA, "{}"),
        ("user_series", USER_SERIES_SCHEMA[1:], "nullif({}, 'NaN')"),
    )
    for ordinal, field in enumerate(fields)
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each data column's position, type and non-null count for the chart and series tables."""
    return _summarize_both_tables(spark, data_dir, profile.table_profile)


TABLE_PROFILE_SQL = f"SELECT * EXCLUDE (n_rows) FROM ({_PRESENCE_SQL})"


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each data column of the chart and series tables."""
    return _summarize_both_tables(spark, data_dir, profile.missing_counts)


MISSING_COUNTS_SQL = f"""
SELECT table_name, column_name, n_rows - non_null AS n_missing FROM ({_PRESENCE_SQL})
"""


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a boolean mask of missing values for each chart entry."""
    return filters.missing_mask(tables.chart_entries(spark, data_dir), keep="entry_id")


MISSING_MASK_SQL = (
    "SELECT entry_id, COLUMNS(* EXCLUDE (entry_id)) IS NULL FROM chart_entries"
)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count for each data column."""
    return profile.distinct_counts(tables.read_chart_data(spark, data_dir))


DISTINCT_COUNT_SQL = """
UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (entry_id))) FROM chart_entries)
ON * INTO NAME column_name VALUE n_distinct
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns used for the dashboard's distinct counts."""
    entries_df = tables.chart_entries(spark, data_dir)
    return filters.project_columns(entries_df, ["title", "artist", "region"])


PROJECT_COLUMNS_SQL = "SELECT title, artist, region FROM chart_entries"


def filter_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries with more than two million streams."""
    return filters.filter_above(
        tables.chart_entries(spark, data_dir), "streams", HIT_STREAMS_THRESHOLD
    )


FILTER_ABOVE_SQL = "SELECT * FROM chart_entries WHERE streams > 2000000"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries for the featured title."""
    return filters.filter_equals(
        tables.chart_entries(spark, data_dir), "title", FEATURED_TITLE
    )


FILTER_EQUALS_SQL = "SELECT * FROM chart_entries WHERE title = 'Starboy'"


def group_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by frequency within each chart type."""
    counts_df = frequencies.group_value_counts(
        tables.read_chart_data(spark, data_dir), "chart", "title"
    )
    return frequencies.rank_by_frequency(counts_df, "chart")


GROUP_VALUE_COUNTS_SQL = """
SELECT chart, title, count(*) AS n,
       row_number() OVER (PARTITION BY chart ORDER BY count(*) DESC, title) AS pos
FROM chart_entries WHERE chart IS NOT NULL AND title IS NOT NULL GROUP BY chart, title
"""


def group_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each title's complete rows by frequency to identify duplicates."""
    return frequencies.ranked_row_counts(
        tables.read_chart_data(spark, data_dir), "title"
    )


GROUP_ROW_COUNTS_SQL = """
SELECT *, row_number() OVER (
    PARTITION BY title
    ORDER BY n DESC, chart_rank, chart_date, artist, track_id, region, chart, is_explicit, streams
) AS pos
FROM (SELECT * EXCLUDE (entry_id), count(*) AS n
      FROM chart_entries WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
"""


def frequency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by frequency within each region, including their share of its entries."""
    counts_df = frequencies.group_value_counts(
        tables.read_chart_data(spark, data_dir), "region", "artist"
    )
    return frequencies.rank_by_frequency(counts_df, "region", with_share=True)


FREQUENCY_ORDER_SQL = """
SELECT region, artist, count(*) AS n,
       row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, artist) AS pos,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM chart_entries WHERE region IS NOT NULL AND artist IS NOT NULL GROUP BY region, artist
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five entries of the export."""
    return ordering.head_rows(tables.chart_entries(spark, data_dir), "entry_id")


HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY entry_id) AS pos, *
FROM (FROM chart_entries ORDER BY entry_id LIMIT 5)
"""


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the last five entries of the export, in their original order."""
    return ordering.tail_rows(tables.chart_entries(spark, data_dir), "entry_id")


TAIL_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY entry_id) AS pos, *
FROM (FROM chart_entries ORDER BY entry_id DESC LIMIT 5)
"""
