"""Tests for generating, selecting, smoothing and downsampling series."""

import random
import sys

import numpy as np
import pandas as pd
import pytest

from hitparade.operators.rolling import rolling_mean
from hitparade.operators.series import (
    generate_normal_series,
    downsample_series,
    select_series,
    smooth_series,
)
from hitparade.plans import series as series_jobs
from tests.support import (
    NO_BROADCASTS,
    bag,
    data_dir,
    get_physical_plan,
    settings,
    get_shuffle_partitionings,
)

POINT_SCHEMA = "step bigint, name string, value double"
WIDE_SCHEMA = "row_idx bigint, a double, b double"


@pytest.mark.parametrize(
    ("window", "block_rows"), [(7, 4096), (7, 6), (7, 1), (1, 3), (12, 5)]
)
def test_rolling_mean_matches_pandas_for_any_block_size(table, window, block_rows):
    rng = random.Random(window)
    edge_cases = [None, float("nan"), float("inf"), float("-inf")]
    steps = sorted(rng.sample(range(-(10**15), 10**15), 150))
    rows = [
        (n, rng.choice(edge_cases) if rng.random() < 0.04 else rng.gauss())
        for n in steps
    ]
    df = table("step bigint, `a.b` double", rng.sample(rows, len(rows)))
    means_df = rolling_mean(df, "a.b", "step", window, block_rows=block_rows).orderBy(
        "step"
    )
    expected = pd.Series([value for _, value in rows]).rolling(window).mean()
    np.testing.assert_allclose(means_df.toPandas()["a.b"], expected, atol=1e-12)


def test_gapless_rolling_mean_shuffles_once_and_supports_negative_indices(spark):
    df = spark.range(-20, 20).selectExpr("id AS row_idx", "id AS x")
    means_df = rolling_mean(df, "x", gapless=True, block_rows=4)
    assert get_physical_plan(means_df).count("Exchange") == 1
    assert "SinglePartition" not in get_physical_plan(means_df)
    assert bag(means_df) == bag(
        (n, n - 3.0 if n >= -14 else None) for n in range(-20, 20)
    )


@pytest.mark.parametrize(
    ("job", "for_pivot"),
    [
        (series_jobs.rolling_mean, []),
        (series_jobs.smoothed_series, ["hashpartitioning(step"]),
    ],
)
def test_window_over_sparse_index_shuffles_once_without_materializing(
    spark, job, for_pivot
):
    with settings(spark, NO_BROADCASTS):
        means_df = job(spark, data_dir("sf0.001"))
        assert get_shuffle_partitionings(means_df) == [
            "hashpartitioning(_block",
            *for_pivot,
        ]
    assert all("sf0.001" in path for path in means_df.inputFiles())


@pytest.mark.parametrize("max_series_rows", [0, 3, 99])
def test_rolling_mean_is_computed_per_key(table, max_series_rows):
    series = [("a", 1.0, 3), ("b", 5.0, 9), (None, 2.0, 3)]
    rows = [
        (step, name, value) for name, value, length in series for step in range(length)
    ]
    options = {"block_rows": 2, "max_series_rows": max_series_rows}
    means_df = rolling_mean(
        table(POINT_SCHEMA, rows), "value", "step", 2, keys=["name"], **options
    )
    assert bool(means_df.inputFiles()) == (max_series_rows < 9)
    assert bag(means_df) == bag(
        (step, name, value if step else None) for step, name, value in rows
    )


@pytest.mark.parametrize(
    ("order", "is_copied"),
    [
        ("date_from_unix_date(int(3 * id))", False),
        ("timestamp_micros(id * id * id)", False),
        ("id / 2", True),
    ],
)
def test_date_or_timestamp_ordering_does_not_materialize_sorted_copy(
    spark, order, is_copied
):
    df = spark.range(-200, 200).selectExpr("id", f"{order} AS at", "id AS x")
    means_df = rolling_mean(df, "x", "at", block_rows=20)
    assert bool(means_df.inputFiles()) == is_copied
    assert bag(means_df.drop("at")) == bag(
        (n, n - 3 if n > -195 else None) for n in range(-200, 200)
    )


def test_rolling_mean_of_large_values_does_not_overflow(table):
    df = table("row_idx bigint, x double", [(n, sys.float_info.max) for n in range(7)])
    assert rolling_mean(df, "x").dropna().first().x == pytest.approx(sys.float_info.max)


@pytest.mark.parametrize("gap", [None, float("nan"), float("inf")])
def test_one_missing_value_drops_seven_smoothed_rows_from_all_selected_series(
    table, gap
):
    df = table(
        WIDE_SCHEMA, [(n, float(n), gap if n == 8 else 2.0 * n) for n in range(16)]
    )
    assert bag(smooth_series(df, smooth=True)) == bag(
        [(6, 3, 6), (7, 4, 8), (15, 12, 24)]
    )
    assert smooth_series(df, ["a"], smooth=True).count() == 10


def test_values_are_unchanged_when_smoothing_is_disabled(table):
    result_df = smooth_series(
        table(WIDE_SCHEMA, [(0, 1.0, None), (9, 2.0, 3.0)]), ["b", "a"]
    )
    assert result_df.columns == ["row_idx", "b", "a"]
    assert bag(result_df) == bag([(0, None, 1.0), (9, 3.0, 2.0)])


def test_select_series_returns_requested_columns_and_preserves_steps(spark, table):
    rows = [(1, "Al", 1.0), (1, "Al", 2.0), (1, "al", 4.0), (2, "b.c", float("inf"))]
    points_df = table(POINT_SCHEMA, [*rows, (3, None, 9.0), (None, "Al", 9.0)])

    def collect_series(names):
        wide_df = select_series(points_df, "step", "name", "value", names)
        return wide_df.columns[1:], sorted(wide_df.collect())

    expected_rows = [(1, 4, None), (2, None, None), (3, None, None)]
    assert collect_series(["al", "Zed"]) == (["al", "Zed"], expected_rows)
    assert collect_series([]) == ([], [(1,), (2,), (3,)])
    many_names = ["al", *(f"absent{i}" for i in range(30))]
    assert collect_series(many_names)[0] == many_names and collect_series(many_names)[
        1
    ][0] == (1, 4, *[None] * 30)
    assert collect_series(None)[0] == ["Al", "al", "b.c"]
    all_series_df = select_series(points_df, "step", "name", "value")
    smoothed_df = smooth_series(
        all_series_df, ["al", "Al"], smooth=True, index="step", window=1
    )
    assert smoothed_df.collect() == [(1, 4.0, 3.0)]
    with settings(spark, {"spark.sql.pivotMaxValues": 2}):
        with pytest.raises(ValueError, match="choose"):
            collect_series(None)


def test_generated_series_depends_only_on_seed_name_and_row_index(spark):
    def generate_bob_series(**options):
        return [
            row.Bob
            for row in sorted(generate_normal_series(spark, **options).collect())
        ]

    baseline = generate_bob_series()
    assert len(baseline) == 20
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        assert generate_bob_series(names=["Bob"], n_rows=50)[:20] == baseline
    assert generate_bob_series(seed=7) != baseline
    assert generate_normal_series(spark, [], smooth=True).columns == ["row_idx"]
    assert smooth_series(generate_normal_series(spark), smooth=True).count() == 14


def test_generated_series_are_independent_and_standard_normal(spark):
    pdf = (
        series_jobs.normal_series(spark, data_dir("sf0.1"))
        .orderBy("row_idx")
        .toPandas()
    )
    assert list(pdf.row_idx) == list(range(40_000))
    samples = pdf[["alice", "bob", "charly"]]
    tolerance = 5 / np.sqrt(len(pdf))
    np.testing.assert_allclose(samples.mean(), 0, atol=tolerance)
    np.testing.assert_allclose(samples.var(), 1, atol=2 * tolerance)
    np.testing.assert_allclose((samples.abs() < 1).mean(), 0.6827, atol=tolerance)
    samples_with_lag = samples.join(samples.shift(), rsuffix="_before")
    np.testing.assert_allclose(samples_with_lag.corr(), np.eye(6), atol=tolerance)
    np.testing.assert_allclose(
        pdf.filter(like="_mean"), samples.rolling(7).mean(), atol=1e-9
    )


def test_downsampling_preserves_peaks_and_buckets_by_row_count(table):
    values = [0.0, 9.0, 0.0, None, float("inf")]
    df = table(
        "step bigint, x double", [(10**n, value) for n, value in enumerate(values)]
    )
    assert sorted(downsample_series(df, "step", 2).collect()) == [
        (0, "x", 1, 100, 3, 0.0, 9.0, 3.0),
        (1, "x", 1000, 10_000, 0, None, None, None),
    ]
