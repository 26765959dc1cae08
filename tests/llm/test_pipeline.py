"""Test each pipeline stage, from raw documents to token IDs, against the input it receives."""

from pathlib import Path

import pytest

import corpus_pipeline
from hitparade.llm import jobs, tables
from hitparade.sources.scratch import materialize, new_scratch_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    reference_connected_components,
    reference_repeated_spans,
    read_shared_column,
    strip_spans,
)
from tests.llm.test_near_duplicates import build_shingle_sets
from tests.support import bag, data_dir


def run_stages(spark, documents):
    results = [documents]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir("sf0.01")), name))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    return results


@pytest.fixture(scope="module")
def results(spark):
    return run_stages(spark, tables.read_documents(spark, data_dir("sf0.01")))


def test_quality_filter_matches_labels(results):
    filtered_rows = collect_by_doc_id(results[1])
    labels = read_shared_column("labels", "quality")
    assert (
        sum((doc_id in filtered_rows) != label for doc_id, label in labels.items())
        <= len(labels) / 100
    )


def test_deduplication_keeps_one_document_per_group(results):
    groups = reference_connected_components(
        build_shingle_sets(
            {doc_id: row.text for doc_id, row in collect_by_doc_id(results[1]).items()}
        )
    )
    assert collect_by_doc_id(results[2]).keys() == set(groups.values()) != groups.keys()


def test_removes_repeated_passages(results):
    texts = {doc_id: row.text for doc_id, row in collect_by_doc_id(results[2]).items()}
    spans = reference_repeated_spans(texts, jobs.PASSAGE_BYTES)
    stripped_texts = {
        doc_id: strip_spans(texts[doc_id], spans[doc_id]).decode(errors="ignore")
        for doc_id in texts
    }
    expected = [
        (doc_id, text, len(text)) for doc_id, text in stripped_texts.items() if text
    ]
    assert stripped_texts != texts and bag(
        results[3].select("doc_id", "text", "n_chars")
    ) == bag(expected)


def test_mix_follows_plan_and_all_rows_are_tokenized(results):
    plan = collect_by_doc_id(jobs.plan_source_mix(results[3]))
    expected = [
        row for row in results[3].collect() for _ in range(plan[row.doc_id].copies)
    ]
    assert bag(results[4]) == bag(expected)
    assert bag(results[5].where("n_tokens > 0").select("doc_id")) == bag(
        r[:1] for r in expected
    )


def test_run_matches_staged_output_and_cleans_up_intermediates(spark, results):
    scratch_dir = Path(new_scratch_path(spark, "any")).parent
    existing_paths = set(scratch_dir.iterdir())
    assert bag(corpus_pipeline.run(spark, data_dir("sf0.01"))) == bag(results[-1])
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


def test_preserves_extra_columns_on_edge_case_rows(spark, odd_documents):
    mixed = run_stages(spark, odd_documents)[-2].collect()
    assert mixed and {value for row in mixed for value in row[5:]} == {"extra"}


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, odd_documents):
    def collect_output_ids(stage):
        result = stage(spark, odd_documents, data_dir("sf0.01"))
        assert (
            result.dtypes == odd_documents.dtypes or stage is corpus_pipeline.tokenize
        )
        return bag(result.select("doc_id"))

    distinct_ids = bag(zip(range(len(EDGE_CASE_TEXTS))))
    duplicate_id = EDGE_CASE_TEXTS.index("two words")
    repetitive_ids = range(len(EDGE_CASE_TEXTS))[-2:]
    assert collect_output_ids(corpus_pipeline.drop_copies) == distinct_ids - bag(
        [(duplicate_id,)]
    )
    assert collect_output_ids(corpus_pipeline.cut_passages) == distinct_ids - bag(
        zip(repetitive_ids)
    )
    assert (
        distinct_ids
        <= collect_output_ids(corpus_pipeline.mix_sources)
        <= distinct_ids + distinct_ids
    )
    assert collect_output_ids(corpus_pipeline.tokenize) == bag(
        odd_documents.select("doc_id")
    )


def test_empty_input(spark, no_documents):
    assert run_stages(spark, no_documents)[-1].isEmpty()
