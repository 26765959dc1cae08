"""Approximations stay within their error bounds, and samples are unbiased and deterministic."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitparade.functions.draws import uniform
from hitparade.operators import sketches
from hitparade.plans import estimates
from tests.support import bag, data_dir, run_sql

SCALE = "sf0.1"


@pytest.fixture(scope="module")
def charts():
    return run_sql(data_dir(SCALE), "FROM chart_entries").to_pandas(
        date_as_object=False
    )


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, charts):
    rows = estimates.approx_distinct_count(spark, data_dir(SCALE)).collect()
    data = charts.drop(columns="entry_id")
    assert rows == [
        (name, data[name].count(), close_to(data[name].nunique())) for name in data
    ]


def test_distinct_counts_include_empty_strings_and_exclude_nan(table):
    df = table("text string, x double", [("", float("nan")), ("", None), (None, None)])
    assert sketches.approx_distinct_counts(df).collect() == [
        ("text", 2, 1),
        ("x", 0, 0),
    ]


def test_rollup_counts_distinct_values_across_regions_and_months(spark, charts):
    valid_pdf = charts.dropna(subset=["region", "chart_date"])
    months = valid_pdf.chart_date.dt.to_period("M").dt.start_time.dt.date
    groups = {("all", None, None): valid_pdf}
    groups |= {
        ("region", region, None): rows for region, rows in valid_pdf.groupby("region")
    }
    groups |= {
        ("month", None, month): rows for month, rows in valid_pdf.groupby(months)
    }
    rollup = estimates.approx_kpi_rollup(spark, data_dir(SCALE)).collect()
    assert {row[:3]: row[3:] for row in rollup} == {
        key: (
            len(rows),
            close_to(rows.title.nunique()),
            close_to(rows.artist.nunique()),
        )
        for key, rows in groups.items()
    }


def assert_frequent_values(actual, values):
    exact_counts = Counter(values)
    assert {
        value for value, n in exact_counts.items() if n * 1000 >= len(values)
    } <= actual.keys()
    for value, (n_estimate, group_size) in actual.items():
        assert group_size == len(values)
        assert exact_counts[value] * 2000 >= len(values)
        assert abs(n_estimate - exact_counts[value]) * 2000 <= len(values)


def test_frequent_titles_are_within_error_bounds(spark, charts):
    rows = estimates.approx_frequent_titles(spark, data_dir(SCALE)).collect()
    for chart, titles in charts.groupby("chart").title:
        actual = {row.title: row[2:] for row in rows if row.chart == chart}
        assert_frequent_values(actual, titles.dropna())


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = (
        "CASE WHEN id % 1000 < 300 THEN '' WHEN id % 1000 < 310 THEN string(id % 1000) "
    )
    title_expr += "WHEN id % 3000 = 500 THEN 'rare' ELSE 'once' || id END AS title"
    df = spark.range(600_000).selectExpr("'top' AS chart", title_expr)
    rows = sketches.approx_frequent_values(df, "chart", "title").collect()
    actual = {row.title: row[2:] for row in rows}
    assert len(actual) == 11
    assert_frequent_values(actual, df.toArrow()["title"].to_pylist())


def test_approx_quantiles_are_input_values_within_rank_error(spark, charts):
    rows = estimates.approx_stream_quantiles(spark, data_dir(SCALE)).collect()
    streams_by_region = dict(
        list(charts.dropna(subset="streams").groupby("region").streams)
    )
    assert len(rows) == 5 * len(streams_by_region)
    for region, pct, n, estimate in rows:
        values = streams_by_region[region]
        assert n == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (pct / 100 + 0.005) * n + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.005) * n - 1


def test_approx_quantiles_preserve_bigint_precision(table):
    df = table(
        "region string, streams bigint", [("a", 2**62 + 1), ("b", None), (None, 1)]
    )
    medians_df = sketches.approx_quantiles(df, "region", "streams", [50])
    assert medians_df.collect() == [("a", 50, 1, 2**62 + 1)]


def test_sample_per_group_selects_lowest_draws_regardless_of_partitioning(spark):
    df = spark.range(1, 5000).withColumn("size_class", F.floor(F.log2("id")))
    draws_pdf = df.withColumn("draw", uniform(42, F.col("id"))).toPandas()
    expected = (
        draws_pdf.sort_values("draw").groupby("size_class").head(5).drop(columns="draw")
    )
    for input_df in (df, df.repartition(3)):
        sample_df = sketches.sample_per_group(input_df, "size_class", "id")
        assert bag(sample_df) == bag(expected.to_numpy())


def test_preview_samples_uniformly_per_region_and_chart(spark, charts):
    sample_pdf = estimates.preview_sample(spark, data_dir(SCALE)).toPandas()
    groups = charts.groupby(["region", "chart"]).entry_id
    sample_sizes = sample_pdf.groupby(["region", "chart"]).entry_id.nunique()
    pd.testing.assert_series_equal(sample_sizes, groups.size().clip(upper=5))
    percentile_ranks = (groups.rank() - 0.5) / groups.transform("size")
    sampled_ranks = percentile_ranks[charts.entry_id.isin(sample_pdf.entry_id)]
    assert sampled_ranks.mean() == pytest.approx(0.5, abs=1.5 / len(sample_pdf) ** 0.5)
