"""Test source mixing against a reference that sorts each source in memory."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle
from statistics import mean

import pytest
from pyspark.sql import functions as F

from hitparade.functions.draws import uniform
from hitparade.llm import jobs
from hitparade.llm.mixing import SEED, apply_mix, cyclic_weights, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    read_shared_column,
    words,
)
from tests.support import bag, data_dir, get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, quality double"


def reference_targets(sizes):
    """Allocate 150% of the total size across sources using cyclic weights 3, 1, 2.

    Each target is capped at twice its source's size, and the excess is redistributed.
    """
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets = {}
    budget = Fraction(3, 2) * sum(sizes.values())
    while True:
        remaining = budget - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {source: weights[source] for source in weights.keys() - capped}


def test_plan_takes_full_epochs_then_lowest_sampling_keys(table):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["Z", "a", "a", "a", "a", "é", "￿", "🙂", "", None, None]
    rows = [
        (n, "w " * rng.randrange(30), rng.choice(sources), rng.random())
        for n in range(1500)
    ]
    documents = table(DOCUMENT_SCHEMA, rows).repartition(5)
    plan = collect_by_doc_id(
        plan_mix(documents, cyclic_weights(documents, (3, 1, 2)), F.col("quality"))
    )

    draws = dict(documents.select("doc_id", uniform(SEED, "doc_id")).collect())
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(words(text))
    targets = reference_targets(sizes)
    cumulative_sizes = Counter()
    assert {target // sizes[name] for name, target in targets.items()} >= {1, 2}
    for doc_id, text, source, _ in sorted(
        rows, key=lambda row: -math.log(draws[row[0]]) / row[3]
    ):
        size, (epochs, remainder) = len(words(text)), divmod(
            targets[source], sizes[source]
        )
        copies = epochs + (cumulative_sizes[source] + size / 2 < remainder)
        cumulative_sizes[source] += size
        target = pytest.approx(float(targets[source]))
        assert plan[doc_id] == (
            doc_id,
            size,
            sizes[source],
            target,
            copies * size,
            copies,
            source,
        )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark, table):
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "'w' AS text", "'web' AS source"
    )
    weights = table("source string, weight int", [("web", 1)])
    quality = 1 + F.col("doc_id") % 2 * 3
    plan = plan_mix(documents, weights, quality, budget_share=0.1)
    sample_counts = Counter(
        row.doc_id % 2 for row in plan.where("copies = 1").collect()
    )
    assert (
        sample_counts.total() == 600 and 3 < sample_counts[1] / sample_counts[0] < 4.6
    )
    assert bag(
        plan_mix(documents.repartition(7), weights, quality, budget_share=0.1)
    ) == bag(plan)


def test_handles_missing_weights_empty_sources_and_invalid_quality(table):
    rows = [
        (1, "a b", "kept", None),
        (2, "c d", "kept", float("nan")),
        (3, "e", "unlisted", 1.0),
    ]
    rows += [(4, None, "wordless", -1.0), (5, "f g", "kept", float("inf"))]
    weights = table("source string, weight double", [("kept", 1.0), ("wordless", 1.0)])
    plan = plan_mix(
        table(DOCUMENT_SCHEMA, rows), weights, F.col("quality"), budget_share=2 / 7
    )
    assert {doc_id: row.taken for doc_id, row in collect_by_doc_id(plan).items()} == {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 2,
    }


def test_low_quality_documents_are_downsampled(spark):
    plan = collect_by_doc_id(jobs.source_mix(spark, data_dir("sf0.1")))
    sampled = {0: [], 1: []}
    for doc_id, label in read_shared_column("labels", "quality", "sf0.1").items():
        if plan[doc_id].target % plan[doc_id].source_size:
            sampled[label].append(
                plan[doc_id].copies > plan[doc_id].target // plan[doc_id].source_size
            )
    assert mean(sampled[0]) < mean(sampled[1]) / 4


def test_ties_on_id_and_text_are_broken_deterministically(table):
    rows = [(1, "a b", "y", 1.0), (1, "a b", "x", 1.0)]
    for input_rows in (rows, rows[::-1]):
        assert (
            jobs.plan_source_mix(table(DOCUMENT_SCHEMA, input_rows).coalesce(1))
            .first()
            .source
            == "x"
        )


def test_edge_case_rows(odd_documents):
    plan = jobs.plan_source_mix(odd_documents)
    rows = collect_by_doc_id(plan)
    mixed = apply_mix(odd_documents, plan)
    assert [rows[doc_id].size for doc_id in sorted(rows)] == [
        len(words(text)) for text in EDGE_CASE_TEXTS
    ]
    assert mixed.columns == odd_documents.columns
    assert bag(mixed.select("doc_id")) == {
        (doc_id,): row.copies for doc_id, row in rows.items()
    }


def test_empty_input(no_documents):
    assert apply_mix(no_documents, jobs.plan_source_mix(no_documents)).collect() == []


def test_job_approximates_every_target_without_python_udfs(spark):
    plan = jobs.source_mix(spark, data_dir("sf0.01"))
    sources = read_shared_column("documents", "source")
    sizes = Counter()
    for doc_id, text in read_shared_column("documents", "text").items():
        sizes[sources[doc_id]] += len(words(text))
    rows = plan.collect()
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].target == pytest.approx(float(target))
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken <= 2 * row.size for row in rows)
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )
