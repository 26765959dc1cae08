"""Tests that filters, profiles and frequency tables match pandas on edge-case data."""

import random

import pandas as pd
import pytest

from hitparade.operators import filters, frequencies, profile
from hitparade.operators.distribution import describe
from tests.support import (
    NO_BROADCASTS,
    bag,
    get_physical_plan,
    settings,
    get_shuffle_partitionings,
)

NAN = float("nan")
COLUMN_NAMES = ["id", "kind", "a.b", "odd `name"]
_rng = random.Random(0)
ROWS = [
    (
        row_id,
        _rng.choice(["top", "top", "Top", "", None]),
        _rng.choice([1.0, 2.0, 2.5, 4.0, -3.0, NAN, None]),
        _rng.choice([True, False, None]),
    )
    for row_id in range(300)
]
PANDAS_DF = pd.DataFrame(ROWS, columns=COLUMN_NAMES)


@pytest.fixture
def df(table):
    return table("id bigint, kind string, `a.b` double, `odd ``name` boolean", ROWS)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_filters_never_match_missing_values(df):
    assert ids(filters.filter_above(df, "a.b", 2)) == list(
        PANDAS_DF.id[PANDAS_DF["a.b"] > 2]
    )
    assert ids(filters.filter_equals(df, "kind", "top")) == list(
        PANDAS_DF.id[PANDAS_DF.kind == "top"]
    )
    assert ids(filters.filter_equals(df, "a.b", NAN)) == []
    assert ids(filters.filter_equals(df, "kind", None)) == []


def test_drop_missing(df):
    assert ids(filters.drop_missing(df)) == list(PANDAS_DF.dropna().id)
    assert ids(filters.drop_missing(df, "a.b")) == list(
        PANDAS_DF.dropna(subset="a.b").id
    )


def test_projection_preserves_column_order_and_duplicates_and_rejects_unknown_columns(
    df,
):
    projected_df = filters.project_columns(df, ["odd `name", "kind"])
    assert bag(projected_df) == bag((row[3], row[1]) for row in ROWS)
    with pytest.raises(KeyError, match="KIND"):
        filters.project_columns(df, "KIND")


def test_mask_profile_and_missing_counts(df):
    assert bag(filters.missing_mask(df)) == bag(PANDAS_DF.isnull().to_numpy())
    assert (
        dict(profile.missing_counts(df).collect()) == PANDAS_DF.isnull().sum().to_dict()
    )
    assert profile.table_shape(df).first() == PANDAS_DF.shape
    types = ["bigint", "string", "double", "boolean"]
    assert profile.table_profile(df).collect() == list(
        zip(range(4), COLUMN_NAMES, types, PANDAS_DF.count())
    )


def test_distinct_counts_exclude_nan(df):
    assert dict(profile.distinct_counts(df).collect()) == PANDAS_DF.nunique().to_dict()
    assert profile.distinct_count(df, "a.b").first() == (5,)


def test_missing_patterns_and_top_values_treat_nan_as_missing(df):
    patterns = (
        PANDAS_DF.isnull()
        .apply(lambda row: ",".join(row.index[row]), axis=1)
        .value_counts()
    )
    assert (
        dict(profile.missing_patterns(df).drop("n_columns").collect())
        == patterns.to_dict()
    )
    top_values_df = (
        profile.column_top_values(df, 9)
        .where("column_name = 'a.b'")
        .select("value_text", "n")
    )
    assert (
        dict(top_values_df.collect())
        == PANDAS_DF["a.b"].value_counts().rename(str).to_dict()
    )


def test_frequency_tables_skip_incomplete_rows(df):
    value_counts = PANDAS_DF.groupby("kind")["a.b"].value_counts().reset_index()
    assert bag(frequencies.group_value_counts(df, "kind", "a.b")) == bag(
        value_counts.to_numpy()
    )
    row_counts = (
        PANDAS_DF.drop(columns="id").groupby("kind").value_counts().reset_index()
    )
    assert bag(frequencies.group_row_counts(df.drop("id"), "kind")) == bag(
        row_counts.to_numpy()
    )


def test_frequency_order_breaks_ties_by_code_point(table):
    rows = [("x", value, 1) for value in "b🌙～B"] + [("x", "z", 4), ("y", "a", 2)]
    counts_df = table("kind string, value string, n bigint", rows)
    ranked_df = frequencies.rank_by_frequency(
        counts_df, "kind", with_share=True
    ).orderBy("kind", "pos")
    assert ranked_df.select("value", "pos", "share").collect() == [
        ("z", 1, 0.5),
        ("B", 2, 0.125),
        ("b", 3, 0.125),
        ("～", 4, 0.125),
        ("🌙", 5, 0.125),
        ("a", 1, 1.0),
    ]


def test_ranking_needs_extra_shuffles_only_for_skewed_groups(spark):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, -1, id % 50) AS kind", "id * id % 41 AS x"
    )
    expected = bag(
        frequencies.rank_by_frequency(
            frequencies.group_row_counts(skewed_df, "kind"), "kind"
        )
    )
    with settings(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        unsplit_df = frequencies.ranked_row_counts(skewed_df, "kind")
        assert get_shuffle_partitionings(unsplit_df) == ["hashpartitioning(kind"]
        split_df = frequencies.ranked_row_counts(skewed_df, "kind", max_group_rows=100)
        assert (
            len(split_df.inputFiles()) > 2
        ), "the hot group is stored in several slices"
        assert bag(unsplit_df) == bag(split_df) == expected


def test_output_column_name_collision_raises(table):
    with pytest.raises(ValueError, match="rename"):
        frequencies.group_row_counts(table("kind string, N bigint"), "kind")


def test_describe_is_exact_when_group_spans_many_partitions(spark, table):
    rng = random.Random(1)
    rows = [
        ("big", rng.choice([7.0, rng.randrange(-500, 500) / 4, NAN]))
        for _ in range(998)
    ]
    rows += [("one", 3.0), ("two", 1.0), ("two", 2.0), ("none", None), (None, 5.0)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        stats_df = describe(
            table("kind string, x double", rows), "kind", "x", (10, 50, 75)
        )
        actual = stats_df.toPandas().set_index("kind").sort_index()
    expected = pd.DataFrame(rows).groupby(0)[1].describe([0.1, 0.5, 0.75])
    actual_reordered = actual[
        ["n", "mean_x", "stddev_x", "min_x", "p10", "p50", "p75", "max_x"]
    ]
    assert actual_reordered.to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )


@pytest.mark.parametrize("percents", [range(0, 101, 4), [12], [50]])
def test_quantiles_interpolate_across_partition_boundaries(spark, percents):
    squares_df = spark.range(16).selectExpr("'all' AS kind", "id * id AS x")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        stats_row = describe(squares_df, "kind", "x", percents).first()
    expected = (pd.Series(range(16)) ** 2).quantile(
        [percent / 100 for percent in percents]
    )
    assert [stats_row[f"p{percent}"] for percent in percents] == pytest.approx(
        list(expected)
    )


@pytest.mark.parametrize(
    "summary",
    [
        profile.table_profile,
        profile.missing_counts,
        profile.missing_patterns,
        profile.distinct_counts,
        profile.column_top_values,
    ],
)
def test_profile_scans_table_once(df, summary):
    assert get_physical_plan(summary(df)).count("Scan") == 1
