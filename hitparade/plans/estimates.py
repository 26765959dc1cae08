"""Jobs that trade a bounded error for a much cheaper pass over the chart table."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.charts.kpis import kpi_rollup, kpi_sketches
from hitparade.operators import sketches
from hitparade.sources import tables
from hitparade.sources.scratch import new_scratch_path
from hitparade.sources.stored_table import StoredTable


def approx_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each data column."""
    return sketches.approx_distinct_counts(tables.read_chart_data(spark, data_dir))


def approx_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per region and month, then roll them up to estimate song and artist counts."""
    sketch_table = StoredTable(spark, new_scratch_path(spark, "kpi-sketches"))
    sketch_table.replace(kpi_sketches(tables.chart_entries(spark, data_dir)))
    return kpi_rollup(sketch_table.read())


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles in at least 0.1 percent of a chart's entries using a frequent-items sketch."""
    frequent_df = sketches.approx_frequent_values(
        tables.read_chart_data(spark, data_dir), "chart", "title"
    )
    return frequent_df.withColumnRenamed("group_rows", "chart_rows")


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stream count percentiles per region as a baseline for each market."""
    entries_df = tables.chart_entries(spark, data_dir)
    return sketches.approx_quantiles(
        entries_df, "region", "streams", (25, 50, 75, 90, 99)
    )


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random entries per region and chart."""
    entries_df = tables.chart_entries(spark, data_dir)
    return sketches.sample_per_group(entries_df, ["region", "chart"], "entry_id")
