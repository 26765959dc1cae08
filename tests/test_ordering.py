"""Tests for row numbering, head/tail previews and range partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from hitparade.operators.ordering import (
    head_rows,
    tail_rows,
    top_per_group,
    with_dense_index,
    with_group_row_number,
    with_row_index,
)
from hitparade.operators.ranges import (
    covering_intervals,
    sample_range_bounds,
    range_index,
)
from tests.support import bag, get_physical_plan


@pytest.mark.parametrize("n_slices", [None, 1, 7, 40])
def test_row_index_is_dense_for_any_partition_count(table, n_slices):
    keys = random.Random(0).sample([-(2**63), 2**63 - 1, *range(0, 300, 3)], 102)
    df = table("key bigint", [(key,) for key in keys])
    indexed_df = with_row_index(df, [F.desc("key")], n_slices=n_slices)
    assert sorted(indexed_df.collect()) == list(enumerate(sorted(keys, reverse=True)))


def test_tied_rows_get_unique_indices(table):
    indexed_df = with_row_index(
        table("key string", [("a",), (None,), ("a",)]), "key", n_slices=3
    )
    assert sorted(indexed_df.collect()) == [(0, None), (1, "a"), (2, "a")]


@pytest.mark.parametrize("n_slices", [None, 5, 30])
def test_group_row_numbers_and_totals_span_partitions(table, n_slices):
    group_sizes = {"hot": 200, None: 60, "single": 1} | {
        f"small{n}": 3 for n in range(20)
    }
    expected = [
        (group, value, value + 1, sum(range(size)))
        for group, size in group_sizes.items()
        for value in range(size)
    ]
    df = table("`a.b` string, value bigint", [row[:2] for row in reversed(expected)])
    ranked_df = with_group_row_number(
        df, "a.b", "value", "pos", {"total": F.col("value")}, n_slices
    )
    assert bag(ranked_df) == bag(expected)


def test_dense_index_removes_gaps_across_sparse_and_contiguous_ranges(spark):
    serial_expr = "CASE WHEN id < 70000 THEN 2 * id WHEN id < 70100 THEN 300 * id ELSE id + 1e9 END"
    df = spark.range(220_000).selectExpr("id", f"bigint({serial_expr}) AS serial")
    indexed_df = with_dense_index(df, F.col("id") >= 100_000, "serial")
    assert indexed_df.where("row_idx = id").count() == 220_000


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).withColumn("odd", F.col("id") % 2), "odd", "id", 2
    )
    assert bag(top_df) == bag([(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_head_and_tail_preserve_row_index_order(table):
    df = table(
        "row_idx bigint, `a.b` string", [(n * n, None) for n in (5, 1, 7, 3, 2, 6, 4)]
    )
    assert head_rows(df, n=2).collect() == [(1, 1, None), (2, 4, None)]
    assert tail_rows(df, n=2).collect() == [(1, 36, None), (2, 49, None)]
    assert head_rows(df, n=9).collect() == tail_rows(df, n=9).collect()
    assert head_rows(df, n=0).collect() == []
    assert "TakeOrderedAndProject" in get_physical_plan(tail_rows(df))


def test_ranges_are_non_empty_and_upper_bounds_equal_max_keys(spark):
    keys_df = spark.range(-500, 500).selectExpr("id * id * id AS key")
    key = F.col("key")
    bounds = sample_range_bounds(keys_df, key, 50)
    assert 25 < len(bounds) < 100
    assert dict(keys_df.groupBy(range_index(key, bounds)).max("key").collect()) == dict(
        enumerate(bounds)
    )


def test_covering_intervals_exclude_largest_gaps(table):
    keys_df = table("key bigint", [(key,) for key in (-(2**63), 1, 5, 30, 1000)])
    intervals = covering_intervals(keys_df, F.col("key"), cell_bits=2, max_intervals=3)
    assert intervals == [(-(2**63), -(2**63) + 3), (0, 31), (1000, 1003)]
