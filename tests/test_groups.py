"""Tests for processing many small groups and for key filters that reduce shuffle volume."""

import pytest
from pyspark.sql import functions as F

from hitparade.operators import groups, key_filter
from hitparade.operators.groups import apply_per_group
from hitparade.operators.key_filter import KeyFilter
from tests.support import bag, shuffled_rows


def counted(rows):
    return rows.groupBy("key").count()


@pytest.mark.parametrize("ordered", [False, True])
def test_partition_count_scales_with_row_count(spark, monkeypatch, ordered):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 1000)
    result_df = apply_per_group(
        spark.range(30_000).toDF("key"), "key", counted, ordered
    )
    partition_sizes = bag(result_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 1500


@pytest.mark.parametrize("crowded", ["0", "NULL"])
def test_skewed_group_is_partially_aggregated_before_shuffle(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 1000)
    df = spark.range(0, 10_000, 1, 4).selectExpr(
        f"if(id % 5 = 1, id, {crowded}) AS key"
    )
    with shuffled_rows(spark) as shuffle_counts:
        result = bag(apply_per_group(df, "key", counted))
    assert result == bag(counted(df)) and max(shuffle_counts) == 2000


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("id", "nullif(string(id), '0') AS key")
    keys_df = df.where("id % 10 = 0")
    matched, unmatched = map(bag, KeyFilter(keys_df, "key").split(df))
    assert (
        matched + unmatched == bag(df)
        and bag(keys_df) <= matched
        and matched.total() < 2500
    )
    assert KeyFilter(keys_df.limit(0), "key").split(df)[1].count() == 20_000

    monkeypatch.setattr(key_filter, "_MAX_BLOCKS", 2)
    assert bag(keys_df) <= bag(KeyFilter(keys_df, "key").split(df)[0])
