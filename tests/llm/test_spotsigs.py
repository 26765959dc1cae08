"""Test SpotSigs fingerprints against reference signatures built word by word."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.kernels.words import word_hashes
from hitparade.llm.neighbours import with_previous_text
from hitparade.llm.spotsigs import (
    SpotSigs,
    compare_texts,
    fingerprint_texts,
    learn_anchors,
    find_duplicate_groups,
    find_duplicate_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    reference_similar_pairs,
    collect_by_doc_id,
    reference_connected_components,
    replace_random_words,
    generate_text,
    read_shared_column,
)
from tests.support import bag

ANCHORS = ("a", "and", "of", "the")
SCHEME = SpotSigs(ANCHORS)


def plain_words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def spots(text, chain_words=2, distance=1):
    words, signatures = plain_words(text), set()
    hashes = word_hashes(Ragged.from_arrow(pa.array([" ".join(words)]))).values.tolist()
    ranks = [
        0 if word in ANCHORS else word_hash for word, word_hash in zip(words, hashes)
    ]
    anchor_positions = {pos for pos, rank in enumerate(ranks) if rank == 0}
    for start in range(len(words) - 31):
        min_rank = min(ranks[start : start + 32])
        anchor_positions |= {
            pos for pos in range(start, start + 32) if ranks[pos] == min_rank
        }
    for pos in anchor_positions | ({-1} if words else set()):
        content_words = [
            word for word in words[pos + 1 : pos + 99] if word not in ANCHORS
        ]
        anchor = words[pos] if pos >= 0 else None
        signatures.add((anchor, *content_words[distance - 1 :: distance][:chain_words]))
    return signatures


def jaccard_similarity(text, other_text):
    signatures = SCHEME.signatures(pa.array([text, other_text]))
    left = set(signatures[0])
    right = set(signatures[1])
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randint(40, 400)) for _ in range(25)]
    variants = [
        replace_random_words(rng, text, rng.randint(1, 25))
        for text in originals
        for _ in range(3)
    ]
    truncated = [text[: int(len(text) * rng.uniform(0.7, 0.95))] for text in originals]
    anchors_replaced = [
        re.sub(r"\b(a|and|of|the)\b", "|", text, count=40) for text in originals[:9]
    ]
    return [
        *originals,
        *variants,
        *truncated,
        *anchors_replaced,
        "no anchors here",
        "the of and",
        "The end",
    ]


@pytest.mark.parametrize(("chain_words", "distance"), [(2, 1), (3, 2)])
def test_similarities_and_match_flags_are_exact_despite_pruning(
    table, texts, chain_words, distance
):
    pairs = [(text, other) for text in texts[:25] + texts[-3:] for other in texts]
    pairs_df = table(
        "doc_id bigint, text string, other string",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    scheme = SpotSigs(ANCHORS, chain_words, distance)
    sets = {text: spots(text, chain_words, distance) for text in texts}
    for doc_id, row in collect_by_doc_id(
        compare_texts(pairs_df, ["other"], scheme)
    ).items():
        left, right = map(sets.get, pairs[doc_id])
        assert len(row.fingerprint) == 16 * len(left)
        assert len(row.other_fingerprint) == 16 * len(right)
        assert row.near_other == len(left & right) / len(left | right)
        assert row.matches_other == (row.near_other >= 0.75)


def test_boilerplate_case_and_punctuation_affect_only_start_signature():
    page = "The quick fox, and a lazy dog sleeps."
    with_boilerplate = f"Home | News | Login\n{page.upper()}\nImprint | Contact"
    signatures = SCHEME.signatures(
        pa.array([page, with_boilerplate, page.upper().replace(",", "")])
    )
    assert signatures[0].tolist() == signatures[2].tolist()
    assert signatures.lengths.tolist() == [4, 4, 4] and len(set(signatures.values)) == 5


@pytest.mark.parametrize("n_anchors", [0, 10, 100])
def test_similarity_tracks_text_overlap_regardless_of_anchor_count(n_anchors):
    words = [f"w{n}" for n in range(501)]
    for pos in random.Random(0).sample(range(490), n_anchors):
        words[pos] = "the"
    assert jaccard_similarity(" ".join(words[:490]), " ".join(words)) > 0.9
    assert jaccard_similarity(" ".join(words[:490]), " ".join(words[:245])) < 0.6


def test_learn_anchors_selects_frequently_repeated_words_across_languages(table):
    texts = [
        f"Home Login {text}"
        for text in read_shared_column("documents", "text").values()
    ]
    doc_freqs = Counter(
        word
        for words in map(plain_words, texts)
        for word, n in Counter(words).items()
        if n > 1 and 100 * n >= len(words)
    )
    anchors = learn_anchors(table(TEXT_SCHEMA, enumerate(texts)))
    assert anchors == sorted(
        word for word, n in doc_freqs.items() if 100 * n >= len(texts)
    )
    assert {"the", "der", "le", "el"} < set(anchors) and "login" not in anchors


def test_duplicate_pairs_and_groups_match_brute_force(table, texts):
    distinct_texts = dict(
        enumerate({frozenset(spots(text)): text for text in texts}.values())
    )
    documents = table(TEXT_SCHEMA, distinct_texts.items())
    sets = {k: spots(t) for k, t in distinct_texts.items()}
    expected = [
        (*pair, similarity)
        for pair, similarity in reference_similar_pairs(sets).items()
    ]
    assert len(expected) > 50 and bag(find_duplicate_pairs(documents, SCHEME)) == bag(
        expected
    )
    groups = collect_by_doc_id(find_duplicate_groups(documents, SCHEME))
    assert {
        doc_id: row.component_id for doc_id, row in groups.items()
    } == reference_connected_components(sets)


def test_fingerprinting_handles_edge_case_rows(odd_documents):
    fingerprinted = fingerprint_texts(odd_documents, SCHEME)
    assert fingerprinted.columns == odd_documents.columns
    assert all(
        len(row.fingerprint) == 16 * len(spots(row.text))
        for row in fingerprinted.collect()
    )
    compared = compare_texts(
        odd_documents.withColumn("twin", F.col("text")), ["twin"], SCHEME
    )
    assert bag(
        compared.select("doc_id", "twin_fingerprint", "near_twin", "matches_twin")
    ) == bag(fingerprinted.select("doc_id", "fingerprint", F.lit(1.0), F.lit(True)))


def test_duplicate_detection_handles_edge_case_rows(odd_documents):
    sets = dict(enumerate(map(spots, EDGE_CASE_TEXTS)))
    expected = [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in reference_connected_components(sets).items()
    ]
    assert bag(find_duplicate_groups(odd_documents, SCHEME)) == bag(expected)
    assert find_duplicate_pairs(odd_documents, SCHEME).collect() == [(4, 5, 1.0)]
    assert learn_anchors(odd_documents) == []


def test_empty_input(no_documents):
    scheme = SpotSigs(learn_anchors(no_documents))
    assert compare_texts(no_documents, ["source"], scheme).collect() == []
    assert find_duplicate_groups(no_documents, scheme).collect() == []
    assert with_previous_text(no_documents).collect() == []


@pytest.mark.parametrize("n_rows", [1, 3000])
def test_each_document_is_joined_to_previous_text_and_own_metadata(table, n_rows):
    ids = sorted(
        [-(2**63), 2**63 - 1, *random.Random(0).sample(range(10**6), 2998)][:n_rows]
    )
    texts = [None if doc_id % 7 == 0 else f"text {doc_id}" for doc_id in ids]
    documents = table(
        TEXT_SCHEMA, [*zip(ids, texts), (ids[0], None), (None, "nobody's")]
    )
    metadata = {doc_id: doc_id % 5 for doc_id in [*ids[::2], -1, -2, -3]}
    paired = with_previous_text(
        documents, table("doc_id bigint, home int", metadata.items())
    )
    assert bag(paired) == bag(
        (metadata.get(doc_id), doc_id, texts[pos] or "", texts[pos - 1] or "")
        for pos, doc_id in enumerate(ids)
    )
