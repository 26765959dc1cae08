"""Test the operators under cluster conditions: hot keys, task retries and executors without the package."""

import random
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle

from hitparade.llm import class_models, jobs, tables
from hitparade.llm.__main__ import main
from hitparade.llm.exchange import detect_hot_keys
from hitparade.llm.interpolated_lm import score_documents
from hitparade.llm.language import LanguageIdentifier
from hitparade.llm.lookups import LookupPartition
from hitparade.llm.near_duplicates import near_duplicate_groups, shingle_join
from hitparade.llm.quality import QualityClassifier
from hitparade.llm.repeats import PartitionConfig, _build_segments, remove_repeats
from hitparade.llm.spotsigs import SpotSigs
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import bag, data_dir, settings


def test_detects_only_common_passage_shingles_as_hot_keys(table):
    rng = random.Random(1)
    extract_shingles = shingle_join().sets_of
    passage = generate_text(rng, 30)
    texts = [
        generate_text(rng, 30) + f" {passage}" * (doc_id % 3 == 0)
        for doc_id in range(1500)
    ]
    hot_keys = detect_hot_keys(
        table(TEXT_SCHEMA, enumerate(texts)), extract_shingles, min_texts=200
    )
    assert set(hot_keys.keys) == set(extract_shingles(pa.array([passage])).values)


def test_hot_region_handling_reduces_shard_skew(table):
    rng = random.Random(2)
    passage = generate_text(rng, 150)
    rows = [
        (
            doc_id,
            0,
            f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}".encode(),
        )
        for doc_id in range(1500)
    ]
    regions = table("doc_id bigint, offset bigint, text binary", rows)

    def get_max_shard_fraction(hot_regions):
        segments, _ = _build_segments(
            regions, 400, 32, PartitionConfig(hot_regions=hot_regions)
        )
        distinct_df = segments.select("shard", "digest").distinct()
        shard_sizes = bag(distinct_df.select("shard"))
        return max(shard_sizes.values()) / shard_sizes.total()

    assert (
        get_max_shard_fraction(hot_regions=100)
        < get_max_shard_fraction(hot_regions=10**6) / 2
    )


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, remove_repeats, score_documents]
)
def test_results_are_independent_of_partitioning_and_task_retries(spark, operator):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this executor is gone")
            yield batch

    documents = tables.read_documents(spark, data_dir("sf0.001")).select(
        "doc_id", "text"
    )
    expected = operator(documents).toArrow().sort_by("doc_id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}):
        flaky_df = documents.repartition(2).mapInArrow(
            fail_first_attempt, documents.schema
        )
        assert operator(flaky_df).toArrow().sort_by("doc_id") == expected


def test_task_closures_deserialize_without_package_installed(tmp_path):
    toxicity_objects = (
        class_models._partial_mean_weights,
        class_models._doc_freqs_and_counts,
        LookupPartition,
    )
    models = (
        QualityClassifier,
        *toxicity_objects,
        LanguageIdentifier,
        jobs.load_tokenizer(),
    )
    other_objects = (
        SpotSigs(["the"]).signatures,
        shingle_join(),
        jobs.load_tokenizer_pair(),
    )
    payload = cloudpickle.dumps([*models, *other_objects])
    load_script = "import pickle, sys; sys.modules['hitparade'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=payload, cwd=tmp_path, check=True
    )


def test_job_runs_from_command_line(spark, tmp_path):
    main(["fingerprint_groups", data_dir("sf0.001"), "--output", f"{tmp_path}/groups"])
    groups = spark.read.parquet(f"{tmp_path}/groups")
    assert groups.count() == tables.read_documents(spark, data_dir("sf0.001")).count()
    assert 0 < groups.where("component_id < doc_id").count() < groups.count() / 4
