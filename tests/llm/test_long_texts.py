"""Test that a synthetic 20 MB text of unique words is processed without truncation."""

import pytest
from pyspark.sql import functions as F

from hitparade.llm import jobs
from hitparade.llm.near_duplicates import near_duplicate_groups
from hitparade.llm.repeats import find_repeats
from hitparade.llm.spotsigs import SpotSigs, fingerprint_texts
from hitparade.llm.text_measures import compute_text_metrics
from hitparade.sources.scratch import materialize
from tests.llm.support import TEXT_SCHEMA, collect_by_doc_id

N_WORDS = 400_000
LONG_TEXT = " ".join(f"{n:07}{'x' * 42}" for n in range(N_WORDS))
LONG_TEXT_SUFFIX = LONG_TEXT[-1000:]


@pytest.fixture(scope="module")
def documents(table):
    rows = [(1, LONG_TEXT, None), (2, LONG_TEXT_SUFFIX, None)]
    return materialize(table(f"{TEXT_SCHEMA}, source string", rows), "long-text")


def test_finds_repeat_at_end_of_long_text(documents):
    spans = collect_by_doc_id(find_repeats(documents))[1].spans
    assert spans == [(len(LONG_TEXT) - len(LONG_TEXT_SUFFIX), len(LONG_TEXT))]


def test_processes_every_word_of_long_text(documents):
    assert (
        collect_by_doc_id(near_duplicate_groups(documents))[1].n_shingles == N_WORDS - 4
    )
    assert (
        collect_by_doc_id(compute_text_metrics(documents))[1].n_distinct_words
        == N_WORDS
    )
    assert collect_by_doc_id(jobs.plan_source_mix(documents))[1].size == N_WORDS
    fingerprints = fingerprint_texts(documents, SpotSigs([], max_gap=1))
    assert fingerprints.agg(F.max(F.length("fingerprint"))).first()[0] == 16 * (
        N_WORDS + 1
    )
