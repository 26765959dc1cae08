"""Test repeated passage removal against a brute-force count of all sliding windows."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitparade.llm import jobs, repeats
from hitparade.llm.kernels.prefix_free import sorted_windows
from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.repeats import PartitionConfig, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_doc_id,
    replace_random_words,
    generate_text,
    reference_repeated_spans,
    read_shared_column,
    strip_spans,
)
from tests.support import data_dir

block_strategy = st.sampled_from(
    [b"a", b"b", b"\x00", b"abab", b"aaaaaaaaa", b"the quick brown fox "]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(block_strategy, min_size=1, max_size=15).map(b"".join),
        min_size=1,
        max_size=6,
    ),
    st.integers(7, 45),
    st.integers(2, 30),
)
def test_sorted_windows_matches_naive_sort(texts, length, spacing):
    data = Ragged.from_arrow(pa.array(texts))
    starts, equals_next = sorted_windows(data, length, spacing)
    windows = [data.values[start : start + length].tobytes() for start in starts]
    assert windows == sorted(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    assert equals_next.tolist() == [a == b for a, b in zip(windows, windows[1:])]


def assert_repeated_spans_removed(result, texts, length):
    rows = collect_by_doc_id(result)
    expected = reference_repeated_spans(texts, length)
    assert {
        doc_id: list(map(tuple, row.removed_spans)) for doc_id, row in rows.items()
    } == expected
    for doc_id, row in rows.items():
        assert row.kept_bytes == strip_spans(texts[doc_id], expected[doc_id])
    return rows


@pytest.mark.parametrize(("length", "hot_regions"), [(400, 1024), (400, 8), (40, 8)])
def test_removes_exactly_the_repeated_bytes(table, length, hot_regions):
    rng = random.Random(length)
    base = generate_text(rng, 400)
    boilerplate = generate_text(rng, 120)
    repeated = generate_text(rng, 90)
    texts = [
        base,
        base,
        replace_random_words(rng, base, 3),
        f"{repeated} between {repeated}",
        generate_text(rng, 500),
    ]
    texts += [
        f"{generate_text(rng, 30)} {boilerplate} {generate_text(rng, 30)}"
        for _ in range(40)
    ]
    for size in (length - 1, length, length + 1, length + 30) * 5:
        passage = generate_text(rng, length)[:size]
        texts += [
            f"{generate_text(rng, 20)}<{passage}>{generate_text(rng, 20)}",
            f"[{passage}]",
            passage,
        ]
    texts += [
        "q" * length,
        "r" * (length + 1),
        "ab" * 2000,
        "é漢" * 300,
        "over " * 900 + "done",
    ]
    split_passage = generate_text(rng, length)[: length + 10]
    texts = dict(
        enumerate(
            [
                *texts,
                split_passage[: length // 2],
                split_passage[length // 2 :],
                split_passage,
            ]
        )
    )
    result = remove_repeats(
        table(TEXT_SCHEMA, texts.items()),
        length,
        PartitionConfig(hot_regions=hot_regions),
    )
    assert_repeated_spans_removed(result, texts, length)


@pytest.mark.parametrize("n_forms", [400, 1600])
def test_shard_size_is_bounded_for_templated_documents(table, monkeypatch, n_forms):
    rng = random.Random(1)
    original_sort_shards = repeats._sort_shards
    max_shard_sizes = []
    questions = [generate_text(rng, 2) for _ in range(16)]
    texts = {
        n: "".join(q + rng.choice("+-?") for q in questions) for n in range(n_forms)
    }

    def spy_sort_shards(segments, length):
        sizes = segments.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"))
        max_shard_sizes.append(sizes.agg(F.zeroifnull(F.max("n"))).first()[0])
        return original_sort_shards(segments, length)

    monkeypatch.setattr(repeats, "_sort_shards", spy_sort_shards)
    result = remove_repeats(
        table(TEXT_SCHEMA, texts.items()), 80, PartitionConfig(shard_bytes=1500)
    )
    rows = assert_repeated_spans_removed(result, texts, 80)
    assert any(row.removed_spans for row in rows.values())
    assert len(max_shard_sizes) > 1 and max(max_shard_sizes) <= 3000


def test_splitting_a_multibyte_character_leaves_valid_text(table):
    passage = generate_text(random.Random(3), 100)
    rows = collect_by_doc_id(
        remove_repeats(table(TEXT_SCHEMA, [(1, f"x{passage}é!"), (2, f"y{passage}è?")]))
    )
    assert (rows[1].kept_bytes, rows[1].kept_text) == (b"x\xa9!", "x!")


def test_edge_case_rows(odd_documents):
    result = remove_repeats(odd_documents)
    assert result.columns == [
        *odd_documents.columns,
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    rows = assert_repeated_spans_removed(result, dict(enumerate(EDGE_CASE_TEXTS)), 400)
    assert (rows[0].kept_text, rows[3].kept_text, rows[3].spans) == (
        None,
        "word",
        "extra",
    )


def test_empty_input(no_documents):
    assert remove_repeats(no_documents).collect() == []


def test_job_matches_reference_for_every_document(spark):
    texts = read_shared_column("documents", "text", "sf0.001")
    rows = collect_by_doc_id(jobs.repeated_passages(spark, data_dir("sf0.001")))
    removed_spans = reference_repeated_spans(texts, 400)
    passage_spans = reference_repeated_spans(texts, jobs.PASSAGE_BYTES)
    assert rows.keys() == texts.keys() and removed_spans != passage_spans
    for doc_id, row in rows.items():
        n_bytes = len(texts[doc_id].encode())
        kept_bytes = strip_spans(texts[doc_id], removed_spans[doc_id])
        assert row[1:4] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans[doc_id]),
        )
        assert row.kept_sha256 == sha256(kept_bytes).hexdigest()
        assert (row.removed_spans, row.kept_text) == (
            removed_spans[doc_id],
            kept_bytes.decode(errors="ignore"),
        )
        assert row.passage_spans == passage_spans[doc_id]
        assert row.n_passage_bytes == n_bytes - len(
            strip_spans(texts[doc_id], passage_spans[doc_id])
        )
