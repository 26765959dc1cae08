"""Test the shared array kernels against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.llm.exchange import VARINT, Packets
from hitparade.llm.kernels import varint
from hitparade.llm.kernels.hashing import shingles
from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.kernels.words import (
    byte_ngrams,
    lower_ascii,
    normalise_words,
    word_hashes,
)
from hitparade.llm.tasks import split_batches
from tests.llm.support import words

quick_settings = settings(max_examples=150, deadline=None, database=None)
texts_strategy = st.lists(st.none() | st.text("aAb \n\x00é", max_size=40), max_size=8)


def ragged_to_lists(ragged):
    return [ragged[row].tolist() for row in range(len(ragged))]


def assert_one_to_one(hashes, values):
    assert [len(row) for row in hashes] == [len(row) for row in values]
    pairs = {pair for rows in zip(hashes, values) for pair in zip(*rows)}
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@quick_settings
@given(texts_strategy)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    column = pa.array(["sliced away", *texts], pa.string())[1:]
    hashes = word_hashes(lower_ascii(Ragged.from_arrow(column)))
    word_lists = list(map(words, texts))
    assert_one_to_one(ragged_to_lists(hashes), word_lists)
    expected_shingles = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))]
        for w in word_lists
    ]
    assert_one_to_one(ragged_to_lists(shingles(hashes, 3)), expected_shingles)
    assert ragged_to_lists(hashes.distinct()) == [
        sorted(set(row)) for row in ragged_to_lists(hashes)
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (300 - pos) for pos in range(301)]
    assert len(set(word_hashes(Ragged.from_arrow(pa.array(variants))).values)) == 301


def test_normalise_words_and_byte_ngrams_respect_text_boundaries():
    normalised = normalise_words(pa.array([" Hi,  É2!", "", "...", "b"]))
    assert [bytes(row).decode() for row in ragged_to_lists(normalised)] == [
        "hi é ",
        "",
        "",
        "b ",
    ]
    assert [int(ngram).to_bytes(3) for ngram in byte_ngrams(normalised, 3)[3]] == [
        b"  b",
        b" b ",
    ]


@quick_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varint_round_trip(values):
    assert (
        varint.decode(varint.encode(np.array(values, np.int64)).values).tolist()
        == values
    )


def test_packets_are_routed_by_shard_and_ordered_by_sender():
    packets = Packets(wide=np.int64, small=VARINT)
    values = np.array([5, 300, 7, 70_000])
    sent = [
        packets.pack(
            np.array([2, 70_000, 2, 2]), sender, wide=-values, small=values + sender
        )
        for sender in (9, 1)
    ]
    rows = pa.Table.from_batches(sent)
    received = packets.unpack(rows.filter(np.array(rows["shard"]) == 2))
    assert received.sender.tolist() == [1, 1, 1, 9, 9, 9]
    assert received.wide.tolist() == [-5, -7, -70_000] * 2
    assert received.small.tolist() == [6, 8, 70_001, 14, 16, 70_009]


def test_split_batches_bounds_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["a" * 900, None, "b" * 50_000, "", "c" * 900, "d" * 900]}
    )
    chunks = [chunk["text"].to_pylist() for chunk in split_batches([batch], 2000)]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 2000 for chunk in chunks)
