"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import os
import random
from hashlib import sha256
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hitparade.llm import bpe, jobs
from hitparade.llm.kernels.merges import Merges
from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets
from tests.llm.support import TEXT_SCHEMA, generate_text, read_shared_column
from tests.support import bag, data_dir


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


@pytest.fixture(scope="module")
def expected():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )

    def encode_and_decode(text):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        return len(ids), np.array(ids, "<u4").tobytes(), decoded

    return encode_and_decode


def test_edge_case_texts_match_reference(table, tokenizer, expected):
    rng = random.Random(1)
    fragments = [
        *"aAsStT'’ \t\n\x1c\x85\xa0 .!12²İẞΣé漢🙂́<|",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        "<|ENDOFTEXT|> <|startoftext|>x",
        "!" * 999,
        generate_text(rng, 900).replace(" ", ""),
    ]
    encoded_df = bpe.encode(
        table(TEXT_SCHEMA, enumerate(texts)), tokenizer, with_decoded=True
    )
    assert bag(encoded_df) == bag(
        (doc_id, *expected(text)) for doc_id, text in enumerate(texts)
    )


def test_encodes_every_character_in_first_two_unicode_planes(
    table, tokenizer, expected
):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        " ".join(f"a{c}.{c}1" for c in batch) for batch in batched(characters, 500)
    ]
    encoded_df = bpe.encode(
        table(TEXT_SCHEMA, enumerate(texts)).repartition(8), tokenizer
    )
    assert bag(encoded_df) == bag(
        (doc_id, *expected(text)[:2]) for doc_id, text in enumerate(texts)
    )


def test_falls_back_to_merge_only_for_incorrect_proposals(tokenizer, monkeypatch):
    merges = tokenizer.merges
    words = tokenizer.symbols(
        pa.array(sorted(set(generate_text(random.Random(2), 3000).split())))
    )
    proposed = merges.propose(words)
    exact = merges.merge(words)
    merge_batch_sizes = []
    n_incorrect = sum(
        proposed[row].tolist() != exact[row].tolist() for row in range(len(words))
    )
    original_merge = Merges.merge
    monkeypatch.setattr(
        Merges,
        "merge",
        lambda self, w: merge_batch_sizes.append(len(w)) or original_merge(self, w),
    )
    assert merges.encode(words).values.tolist() == exact.values.tolist()
    assert merge_batch_sizes == [n_incorrect] and 0 < n_incorrect < len(words)


@pytest.mark.parametrize("seed", range(10))
def test_verification_is_exact_for_random_merge_lists(seed):
    rng, pairs = random.Random(seed), []
    while len(pairs) < 14:
        pair = rng.randrange(2 + len(pairs)), rng.randrange(2 + len(pairs) // 2)
        pairs += [pair] * (pair not in pairs)
    merges = Merges(16, *np.array(pairs).T, np.arange(2, 16))
    words = [word for length in range(1, 11) for word in product((0, 1), repeat=length)]
    words = Ragged(
        np.concatenate(words),
        lengths_to_offsets(np.array([len(word) for word in words])),
    )
    assert merges.encode(words).values.tolist() == merges.merge(words).values.tolist()


def test_handles_edge_case_rows(odd_documents, tokenizer, expected):
    decoded_df = bpe.decode(bpe.encode(odd_documents, tokenizer), tokenizer)
    assert bag(decoded_df) == bag(
        (row.doc_id, *expected(row.text)) for row in odd_documents.collect()
    )


def test_decode_ignores_null_and_unknown_ids(table, tokenizer):
    ids_df = table(
        "token_ids binary", [(None,), (np.array([10**6, 320], "<u4").tobytes(),)]
    )
    assert bag(bpe.decode(ids_df, tokenizer).select("decoded")) == bag(
        [("",), ("a</w>",)]
    )


def test_handles_input_without_words(table, no_documents, tokenizer):
    assert bpe.encode(no_documents, tokenizer).collect() == []
    assert bag(bpe.encode(table(TEXT_SCHEMA, [(1, None)]), tokenizer, True)) == bag(
        [(1, 0, b"", "")]
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_job_computes_digests_for_every_document(spark, expected):
    expected_by_id = {
        doc_id: expected(text)
        for doc_id, text in read_shared_column("documents", "text").items()
    }
    assert bag(jobs.token_digests(spark, data_dir("sf0.01"))) == bag(
        (
            doc_id,
            n_tokens,
            sha256(ids).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (n_tokens, ids, decoded) in expected_by_id.items()
    )
