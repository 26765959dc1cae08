"""Cluster safety tests: pushdown, data skew, shared storage and session config."""

import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hitparade.operators.frequencies import rank_by_frequency
from hitparade.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    lookup_join,
)
from hitparade.operators.ordering import with_row_index
from hitparade.plans.catalog import JOBS
from hitparade.session import default_settings
from hitparade.sources.filesystem import FileSystem
from hitparade.sources.scratch import materialize, new_scratch_path, temporary_tables
from tests.support import data_dir, get_physical_plan, settings


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("filter_above", "GreaterThan(streams,2000000)"),
        ("filter_equals", "EqualTo(title,Starboy)"),
        ("title_history", "EqualTo(title,Starboy)"),
        ("hit_songs", "GreaterThan(streams,2000000)"),
        ("table_shape", "ReadSchema: struct<>"),
        (
            "kpi_overview",
            "struct<title:string,artist:string,region:string,streams:bigint>",
        ),
        ("missing_editions", "struct<chart_date:date,region:string,chart:string>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, name, expected):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert expected in get_physical_plan(JOBS[name](spark, data_dir("sf0.001")))


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 90_000
    assert re.search(r"Join\(skew=true\)", get_physical_plan(joined_df))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_broadcasts_only_within_size_threshold(spark):
    def get_join_plan(n_bytes):
        return get_physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(3), n_bytes), "id")
        )

    assert "Broadcast" in get_join_plan(MAX_BROADCAST_BYTES)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_BYTES + 1)


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    scratch_path = new_scratch_path(make_mock_session("yarn", "hdfs:///shared/"), "x")
    assert scratch_path.startswith("hdfs:///shared/hitparade-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn", None), "x")


def test_materialize_returns_stable_rows_and_preserves_column_names(spark):
    materialized_df = materialize(
        spark.range(20).selectExpr("uuid() AS `a.b`", "id AS `A.B`"), "test"
    )
    assert materialized_df.columns == ["a.b", "A.B"]
    assert sorted(materialized_df.collect()) == sorted(
        materialized_df.repartition(3).collect()
    )


def test_temporary_tables_deletes_only_tables_created_in_block(spark):
    def exists(df):
        return FileSystem(spark, df.inputFiles()[0]).exists(df.inputFiles()[0])

    existing_df = materialize(spark.range(3), "test")
    with temporary_tables(spark):
        temporary_df = materialize(existing_df, "test")
        assert exists(temporary_df)
    assert exists(existing_df) and not exists(temporary_df)


def test_row_indexes_and_ranks_stay_contiguous_after_task_retries(spark):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this executor is gone")
            yield batch

    df = spark.range(0, 45_000, 1, 3).mapInArrow(fail_first_attempt, "id bigint")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        indexed_df = with_row_index(df, "id")
        ranked_df = rank_by_frequency(
            df.selectExpr("id % 2 AS odd", "id", "1 AS n"), "odd"
        )
        assert indexed_df.where("row_idx = id").count() == 45_000
        assert ranked_df.where("pos = id div 2 + 1").count() == 45_000


def test_default_settings_respect_existing_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    configured_key = "spark.sql.shuffle.partitions"
    with default_settings(spark, {unset_key: "3", configured_key: "999"}):
        with default_settings(spark, {unset_key: "4"}):
            assert spark.conf.get(unset_key) == "3"
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("3", "8")
    assert spark.conf.get(unset_key, None) is None
