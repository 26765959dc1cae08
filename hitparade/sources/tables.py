"""The input tables, each read from ``<data_dir>/<name>.parquet`` with its declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitparade import schema


def _read(
    spark: SparkSession, data_dir: str, name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{name}.parquet")


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chart table. ``entry_id`` is unique and defines the export order."""
    return _read(spark, data_dir, "chart_entries", schema.CHART_ENTRIES_SCHEMA)


def read_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chart table without the positional ``entry_id`` column."""
    return chart_entries(spark, data_dir).drop("entry_id")


def chart_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new, late and corrected entries. Duplicates share an ``update_id``."""
    return _read(spark, data_dir, "chart_updates", schema.CHART_UPDATES_SCHEMA)


def chart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chart CSV archive. Each file consists of its records ordered by ``record_id``."""
    return _read(spark, data_dir, "chart_csv", schema.CSV_ARCHIVE_SCHEMA)


def chart_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV upload archive: like ``chart_csv``, but records include their line endings."""
    return _read(spark, data_dir, "chart_uploads", schema.CSV_ARCHIVE_SCHEMA)


def user_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three users' readings in wide format, one row per unique ``step``."""
    return _read(spark, data_dir, "user_series", schema.USER_SERIES_SCHEMA)


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read any number of users' readings in long format, one row per point."""
    return _read(spark, data_dir, "series_points", schema.SERIES_POINTS_SCHEMA)
