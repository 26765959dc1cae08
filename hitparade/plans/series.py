"""Jobs that prepare users' numeric series for a line chart."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.operators import filters, rolling, series
from hitparade.sources import tables

_USERS = ("alice", "bob", "charly")

_MEANS_SQL = ", ".join(
    f"""CASE WHEN count(*) FILTER (isfinite({user})) OVER last_seven = 7
             THEN avg({user}) FILTER (isfinite({user})) OVER last_seven END AS {user}"""
    for user in _USERS
)
_LAST_SEVEN_SQL = "WINDOW last_seven AS (ORDER BY step ROWS 6 PRECEDING)"


def _lower_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def normal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and smooth a reproducible normal series per user, using the stored row count."""
    n_rows = tables.user_series(spark, data_dir).count()
    return _lower_case_names(
        series.generate_normal_series(spark, n_rows=n_rows, smooth=True)
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format readings into one column per default user."""
    points = tables.series_points(spark, data_dir)
    return _lower_case_names(
        series.select_series(
            points, "step", "user_name", "reading", series.DEFAULT_USERS
        )
    )


SELECT_SERIES_SQL = """
SELECT step, sum(reading) FILTER (user_name = 'Alice' AND isfinite(reading)) AS alice,
       sum(reading) FILTER (user_name = 'Bob' AND isfinite(reading)) AS bob,
       sum(reading) FILTER (user_name = 'Charly' AND isfinite(reading)) AS charly
FROM series_points WHERE step IS NOT NULL GROUP BY step
"""


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seven-row rolling mean to the default users' readings and drop incomplete rows."""
    return series.smooth_series(
        select_series(spark, data_dir), smooth=True, index="step"
    )


SMOOTHED_SERIES_SQL = f"""
FROM (SELECT step, {_MEANS_SQL} FROM ({SELECT_SERIES_SQL}) {_LAST_SEVEN_SQL})
WHERE COLUMNS(*) IS NOT NULL
"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-row rolling mean for every user in the series table."""
    return rolling.rolling_mean(tables.user_series(spark, data_dir), _USERS, "step")


ROLLING_MEAN_SQL = f"SELECT step, {_MEANS_SQL} FROM user_series {_LAST_SEVEN_SQL}"


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows where any user's reading is missing."""
    return filters.drop_missing(tables.user_series(spark, data_dir))


DROP_MISSING_SQL = (
    "FROM user_series WHERE NOT (isnan(alice) OR isnan(bob) OR isnan(charly))"
)


def series_plot_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the series table to 500 buckets for plotting, preserving peaks."""
    return series.downsample_series(tables.user_series(spark, data_dir), "step")


SERIES_PLOT_BUCKETS_SQL = """
WITH bucketed AS (
    SELECT *, (row_number() OVER (ORDER BY step) - 1) * 500 // count(*) OVER () AS bucket
    FROM user_series
), cells AS (
    SELECT bucket, step, unnest(['alice', 'bob', 'charly']) AS series_name,
           unnest([CASE WHEN isfinite(cell) THEN cell END FOR cell IN [alice, bob, charly]]) AS cell
    FROM bucketed
)
SELECT bucket, series_name, min(step) AS first_step, max(step) AS last_step,
       count(cell) AS n_values, min(cell) AS min_value, max(cell) AS max_value,
       avg(cell) AS mean_value
FROM cells GROUP BY bucket, series_name
"""
