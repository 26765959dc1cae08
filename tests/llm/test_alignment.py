"""Test token alignment against a reference that encodes whole texts and compares byte ranges."""

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hitparade.llm import jobs, tokenizer_pair
from hitparade.llm.alignment import align_tokens, count_id_pairs, with_link_support
from hitparade.llm.kernels.merge_path import align, diagonal_intersections
from hitparade.llm.kernels.words import byte_alphabet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_doc_id,
    read_shared_column,
)
from tests.support import bag, data_dir, get_physical_plan

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = (f"{TOKENIZER_DIR}/{name}" for name in jobs.ALIGNED_VOCABULARY_FILES)
A = Tokenizer.from_file(A_FILE)
B = SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True
CHAR_TO_BYTE = {character: byte for byte, character in enumerate(byte_alphabet())}

# Synthetic text fragments that exercise tokenizer edge cases.
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000",
    *(
        "  ",
        "the",
        "ing",
        "'s",
        "'",
        "12",
        ";\r",
        "é",
        "e\u0301",
        "漢字",
        "🙂",
        "«",
        "—",
    ),
    *("<|endoftext|>", "<s>", "<unk>", "<0x41>"),
]


@pytest.fixture(scope="module")
def pair():
    return jobs.load_tokenizer_pair()


def reference_tokens(text):
    """Return token ids and bytes for tokenizers A and B, or empty lists unless both round-trip."""
    a_ids = A.encode(f" {text}", add_special_tokens=False).ids
    b_ids = B.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, A.id_to_token(token))) for token in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if B.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b_ids, map(B.id_to_piece, b_ids))
    ]
    if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return a_ids, a_bytes, b_ids, b_bytes
    return [], [], [], []


def reference_links_and_groups(a_lengths, b_lengths):
    """Link the A and B tokens covering each byte, and split groups at shared token boundaries."""
    token_indices = (
        np.repeat(range(len(lengths)), lengths).tolist()
        for lengths in (a_lengths, b_lengths)
    )
    links = sorted(set(zip(*token_indices)))
    boundaries = [
        (a, b)
        for (prev_a, prev_b), (a, b) in pairwise(links)
        if a != prev_a and b != prev_b
    ]
    return links, list(
        pairwise([*links[:1], *boundaries, (len(a_lengths), len(b_lengths))])
    )


def reference_alignment(text):
    a_ids, a_bytes, b_ids, b_bytes = reference_tokens(text)
    links, groups = reference_links_and_groups(
        list(map(len, a_bytes)), list(map(len, b_bytes))
    )
    serialized_groups = ";".join(
        "|".join(
            ",".join(map(str, ids[i:j]))
            for ids, i, j in zip((a_ids, b_ids), start, end)
        )
        for start, end in groups
    )
    return (
        len(a_ids),
        len(b_ids),
        len(groups),
        len(links),
        a_ids,
        b_ids,
        links,
        serialized_groups,
    )


def reference_report(texts):
    alignments = {doc_id: reference_alignment(text) for doc_id, text in texts.items()}
    id_pairs = {
        doc_id: [(a[i], b[j]) for i, j in links]
        for doc_id, (*_, a, b, links, _) in alignments.items()
    }
    counts = Counter(ids for pairs in id_pairs.values() for ids in set(pairs))
    max_counts = Counter()
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    for doc_id, pairs in id_pairs.items():
        n_best = sum(counts[ids] == max_counts[ids[0]] for ids in pairs)
        serialized_groups = alignments[doc_id][-1]
        digest = serialized_groups and sha256(serialized_groups.encode()).hexdigest()
        yield doc_id, *alignments[doc_id][:4], n_best, sum(
            map(counts.get, pairs)
        ), digest


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)), st.integers(1, 70))
def test_alignment_matches_single_merge_for_any_chunk_size(
    a_boundaries, b_boundaries, chunk_size
):
    a_ends, b_ends = (
        np.array(sorted({*boundaries, 60}))
        for boundaries in (a_boundaries, b_boundaries)
    )
    merged = sorted([*((end, "A") for end in a_ends), *((end, "B") for end in b_ends)])
    a_prefix_counts = list(accumulate((side == "A" for _, side in merged), initial=0))
    assert (
        diagonal_intersections(a_ends, b_ends, np.arange(len(merged) + 1)).tolist()
        == a_prefix_counts
    )

    actual = align(a_ends, b_ends, chunk_size)
    links, groups = reference_links_and_groups(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )
    assert list(zip(*actual.links)) == links
    assert list(zip(*actual.groups)) == [
        tuple(np.subtract(end, start)) for start, end in groups
    ]


def test_per_word_encoding_matches_whole_text_encoding(pair, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "_REMEMBERED_BYTES", 20_000)
    rng = np.random.default_rng(0)
    choices = FRAGMENTS + [" "] * 12
    texts = [
        "".join(choices[n] for n in rng.integers(len(choices), size=9))
        for _ in range(4000)
    ]
    texts += [f"a{chr(n)} {chr(n)} b" for n in range(0x3100)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=700)
    for batch, [(a, b)] in pair.encode(batches):
        for row, text in enumerate(batch["text"].to_pylist()):
            assert (a.ids[row].tolist(), b.ids[row].tolist()) == reference_tokens(text)[
                ::2
            ], repr(text)


def test_handles_edge_case_rows(odd_documents, pair):
    aligned_df = align_tokens(odd_documents, pair)
    assert "Exchange" not in get_physical_plan(aligned_df)
    for row, document in zip(
        aligned_df.collect(), odd_documents.collect(), strict=True
    ):
        actual = (*row[:7], list(map(tuple, row.links)), row.groups)
        assert actual == (document.doc_id, *reference_alignment(document.text))


@pytest.mark.parametrize("stretch_words", [1, 7])
def test_chunked_text_alignment_matches_whole_text_alignment(
    table, pair, stretch_words
):
    texts = [
        "",
        "the same words " * 9,
        None,
        "one lost ▁ mark among more than seven words",
    ]
    texts += [" ".join(FRAGMENTS), "the same", ""]
    documents = table(TEXT_SCHEMA, enumerate(texts)).coalesce(1)
    chunked_pair = tokenizer_pair.TokenizerPair(A_FILE, B_FILE, stretch_words)
    rows = align_tokens(documents, chunked_pair).collect()
    assert rows == align_tokens(documents, pair).collect()
    for row, text in zip(rows, texts, strict=True):
        assert (
            *row[1:7],
            list(map(tuple, row.links)),
            row.groups,
        ) == reference_alignment(text)


@pytest.mark.parametrize("part_bytes", [2**20, 600])
def test_link_support_is_independent_of_lookup_partition_size(table, pair, part_bytes):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS[:-1], "lost ▁ mark", "two two words", "unwordy swords"]
        )
    )
    aligned_df = align_tokens(
        table(TEXT_SCHEMA, texts.items()), pair, ["id_pairs"], piece_steps=3
    )
    support_df = with_link_support(
        aligned_df, count_id_pairs(aligned_df), part_bytes
    ).drop("id_pairs")
    assert bag(support_df) == bag(row[:-1] for row in reference_report(texts))
    assert collect_by_doc_id(support_df)[len(EDGE_CASE_TEXTS) - 1][1:] == (0,) * 6


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(table, pair, texts):
    aligned_df = align_tokens(table(TEXT_SCHEMA, enumerate(texts)), pair)
    support_df = with_link_support(aligned_df, count_id_pairs(aligned_df))
    assert support_df.select("groups", "links", "count_sum").collect() == [
        ("", [], 0)
    ] * len(texts)


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer_pair.TokenizerPair(f"{TOKENIZER_DIR}/{jobs.VOCABULARY_FILE}", B_FILE)


def test_job_matches_reference_for_every_document(spark):
    expected = reference_report(read_shared_column("documents", "text", "sf0.001"))
    assert bag(jobs.token_alignments(spark, data_dir("sf0.001"))) == bag(expected)
