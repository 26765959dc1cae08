"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from dataclasses import replace

import numpy as np
import pytest

from hitparade.llm import jobs, set_join
from hitparade.llm.kernels.prefix_join import PrefixIndex, PrefixRule
from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets
from hitparade.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
    shingle_join,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    reference_similar_pairs,
    collect_by_doc_id,
    reference_connected_components,
    replace_random_words,
    generate_text,
    run_sql,
    words,
)
from tests.support import assert_same_table, bag, data_dir, settings


def build_shingle_sets(texts, width=5):
    return {
        doc_id: {
            tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))
        }
        for doc_id, w in ((doc_id, words(text)) for doc_id, text in texts.items())
    }


def expected_groups(sets, threshold="0.75"):
    return bag(
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in reference_connected_components(
            sets, threshold
        ).items()
    )


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with several kinds of overlap.

    It includes exact duplicates, variants near the similarity threshold, a chain of successive
    edits, and texts that share a passage but are rarely similar enough to match.
    """
    rng = random.Random(1)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = (
        [base] * 10
        + [replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(120)]
        + chain
    )
    texts += [f"{generate_text(rng, rng.randint(5, 25))} {passage}" for _ in range(60)]
    texts += [replace_random_words(rng, text, 1) for text in rng.sample(texts, 60)]
    texts += [generate_text(rng, rng.randint(1, 9)) for _ in range(60)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("division", [{}, {"part_sets": 6, "hot_texts": 16}])
def test_groups_match_brute_force_regardless_of_partitioning(table, corpus, division):
    join = replace(shingle_join(), **division)
    groups = near_duplicate_groups(table(TEXT_SCHEMA, corpus.items()), join)
    assert bag(groups) == expected_groups(build_shingle_sets(corpus))


@pytest.mark.parametrize(
    "variation", ["added words", "replaced words", "two templates"]
)
def test_tile_rows_scale_linearly_when_pages_match_only_a_template(
    table, monkeypatch, variation
):
    rng = random.Random(1)
    original_join_tiles = set_join._join_tiles
    row_counts = []
    template = generate_text(rng, 164)
    templates = (
        [template]
        if variation != "two templates"
        else [template, f"{template} and more"]
    )

    def generate_page(page_id):
        if variation == "replaced words":
            return replace_random_words(rng, template, 4)
        return " ".join(
            [rng.choice(templates), *(f"p{page_id}w{n}" for n in range(40))]
        )

    def spy_join_tiles(tiles, rule):
        row_counts.append(tiles.count())
        return original_join_tiles(tiles, rule)

    monkeypatch.setattr(set_join, "_join_tiles", spy_join_tiles)
    monkeypatch.setattr(set_join, "_N_PIVOTS", 0 if variation == "two templates" else 3)
    texts = [*map(generate_page, range(2000)), *templates]
    join = replace(shingle_join(), part_sets=100)
    groups = near_duplicate_groups(table(TEXT_SCHEMA, enumerate(texts)), join)
    assert bag(groups.select("component_id")) == {(0,): len(texts)}
    assert sum(row_counts) < 6 * len(texts)


def test_pairs_include_all_matches_between_distinct_sets(table, corpus):
    sets = build_shingle_sets(corpus, 3)
    join = replace(shingle_join(3, 0.8), part_sets=40)
    canonical_ids = {
        frozenset(sets[doc_id]): doc_id for doc_id in sorted(sets, reverse=True)
    }
    expected = reference_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}, "0.8"
    )
    expected |= {
        (canonical_ids[frozenset(sets[doc_id])], doc_id): 1.0
        for doc_id in sets.keys() - canonical_ids.values()
    }
    actual = near_duplicate_pairs(table(TEXT_SCHEMA, corpus.items()), join)
    assert bag(actual) == bag(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_groups_are_correct_when_tiles_span_arrow_batches(spark, table, corpus):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        groups = bag(
            near_duplicate_groups(table(TEXT_SCHEMA, corpus.items()).coalesce(4))
        )
    assert groups == expected_groups(build_shingle_sets(corpus))


def test_similarity_threshold_is_inclusive(table):
    texts = {
        1: "a b c d e f g",
        2: "a b c d e f g h",
        3: "p q r s t u v",
        4: "p q r s t u v w x",
    }
    groups = near_duplicate_groups(table(TEXT_SCHEMA, texts.items()))
    assert bag(groups) == bag([(1, 3, 1), (2, 4, 1), (3, 3, 3), (4, 5, 4)])


def test_prefix_is_extended_only_with_rare_tokens():
    rule = PrefixRule.of(0.75, max_matches=8)
    doc_freqs = Ragged(np.array([2] * 20 + [2] * 8 + [900] * 12), np.array([0, 20, 40]))
    prefix_lengths = rule.prefix_lengths(doc_freqs.lengths, doc_freqs.lengths)
    assert prefix_lengths.tolist() == [6, 6]
    assert rule.cheapest_matches(doc_freqs, prefix_lengths).tolist() == [8, 3]


def test_requiring_more_matches_prunes_candidates_without_false_negatives():
    rng = random.Random(2)
    sets = {
        set_id: set(rng.sample(range(20), rng.randint(12, 17))) for set_id in range(80)
    }
    sizes = np.array([len(tokens) for tokens in sets.values()])
    sorted_tokens = Ragged(
        np.concatenate([sorted(tokens) for tokens in sets.values()]),
        lengths_to_offsets(sizes),
    )
    index = PrefixIndex(PrefixRule.of(0.75, 8), sorted_tokens, sizes, sizes > 0)
    counts = []
    for n_matches in (1, 4, 8):
        candidates = {(a, b) for a in sets for b in index.candidates(a, n_matches)}
        assert candidates >= reference_similar_pairs(sets).keys()
        counts.append(len(candidates))
    assert counts[0] > counts[1] > counts[2]


def test_edge_case_rows(odd_documents):
    expected = expected_groups(build_shingle_sets(dict(enumerate(EDGE_CASE_TEXTS))))
    assert bag(near_duplicate_groups(odd_documents)) == expected
    deduplicated = drop_near_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    assert collect_by_doc_id(deduplicated).keys() == set(
        range(len(EDGE_CASE_TEXTS))
    ) - {EDGE_CASE_TEXTS.index("two words")}


def test_empty_input(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    expected = run_sql(input_dir, jobs.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_table(
        jobs.near_duplicate_components(spark, input_dir).toArrow(), expected
    )
