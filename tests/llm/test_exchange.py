"""Test that shuffle packets batch records at any shard count and that relays preserve results."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from hitparade.llm import exchange, repeats, tables
from hitparade.llm.exchange import VARINT, Packets
from hitparade.llm.interpolated_lm import score_documents
from hitparade.llm.near_duplicates import near_duplicate_groups
from hitparade.llm.repeats import PartitionConfig, find_repeats, remove_repeats
from tests.support import bag, data_dir, settings

NUMBER_PACKETS = Packets(number=VARINT)


def test_sender_batches_records_with_thirty_million_shards():
    n_shards, numbers = 30_000_000, np.arange(300_000)
    shards = np.random.default_rng(0).integers(n_shards, size=len(numbers))
    assert len(NUMBER_PACKETS.pack(shards, number=numbers)) > 0.99 * len(numbers)
    assert (
        len(NUMBER_PACKETS.between(n_shards).pack(shards, number=numbers))
        < len(numbers) / 50
    )


@pytest.mark.parametrize("fan_out", [8, 20])
def test_relays_deliver_records_exactly_once_in_order_and_batched(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    n_shards = 300
    n_records = 60_000
    records_per_sender = 600
    packets = NUMBER_PACKETS.between(n_shards)

    def pack_batches(batches):
        for numbers in (batch["id"].to_numpy() for batch in batches):
            yield packets.pack(
                numbers % n_shards, numbers[0] // records_per_sender, number=numbers
            )

    def validate_shard(shard, records):
        expected = np.arange(shard, n_records, n_shards)
        matches_expected = np.array_equal(
            [records.number, records.sender], [expected, expected // records_per_sender]
        )
        return pa.record_batch({"shard": [shard], "whole": [matches_expected]})

    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": records_per_sender}
    ):
        packed_df = spark.range(n_records, numPartitions=4).mapInArrow(
            pack_batches, packets.schema
        )
        results = packets.reduce(
            packed_df, validate_shard, "shard bigint, whole boolean"
        ).collect()
        n_relayed_packets = packets.relayed(packed_df).count()
    assert sorted(results) == [(shard, True) for shard in range(n_shards)]
    assert n_relayed_packets <= n_records / 50


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_groups,
        remove_repeats,
        partial(score_documents, block_bytes=2**16),
    ],
)
def test_relays_preserve_operator_results(spark, monkeypatch, no_documents, operator):
    documents = tables.read_documents(spark, data_dir("sf0.001")).select(
        "doc_id", "text"
    )
    expected = operator(documents).toArrow().sort_by("doc_id")
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 4)
    assert operator(documents).toArrow().sort_by("doc_id") == expected
    assert operator(no_documents).isEmpty()


def test_shards_per_task_stays_bounded_at_high_shard_counts(spark):
    numbers = np.arange(640)
    packets = NUMBER_PACKETS.between(640)
    packed_df = spark.createDataFrame(pa.table(packets.pack(numbers, number=numbers)))
    shards = packets.reduce(
        packed_df, lambda shard, _: pa.record_batch({"n": [shard]}), "n bigint"
    )
    shards_per_task = bag(shards.selectExpr("spark_partition_id()"))
    assert (
        shards_per_task.total() == 640
        and max(shards_per_task.values()) <= 2 * exchange.SHARDS_PER_TASK
    )


def test_block_scoring_scales_beyond_session_shuffle_partitions(spark, monkeypatch):
    documents = tables.read_documents(spark, data_dir("sf0.001"))
    expected = score_documents(documents, order=2).toArrow().sort_by("doc_id")
    monkeypatch.setattr(exchange, "SHARDS_PER_TASK", 3)
    scores = score_documents(documents, order=2, block_bytes=2**13)
    assert len(scores.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert scores.toArrow().sort_by("doc_id") == expected


def test_shard_sorting_scales_beyond_session_shuffle_partitions(spark, monkeypatch):
    documents = tables.read_documents(spark, data_dir("sf0.001"))
    original_sort_shards = repeats._sort_shards
    expected = find_repeats(documents).toArrow().sort_by("doc_id")
    partition_counts = []

    def sort_shards_spy(segments, length):
        partition_counts.append(segments.rdd.getNumPartitions())
        return original_sort_shards(segments, length)

    monkeypatch.setattr(repeats, "_sort_shards", sort_shards_spy)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        actual_df = find_repeats(documents, division=PartitionConfig(task_shards=2))
    assert partition_counts[0] > 1 and len(expected) > 0
    assert actual_df.toArrow().sort_by("doc_id") == expected
