"""Test the interpolated language model against a reference built from n-gram counters."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitparade.llm import interpolated_lm, jobs
from hitparade.llm.interpolated_lm import score_documents
from hitparade.llm.kernels import interpolation
from tests.llm.support import (
    TEXT_SCHEMA,
    collect_by_doc_id,
    generate_text,
    read_shared_column,
    words,
)
from tests.support import data_dir

WEIGHTS = np.random.default_rng(0).uniform(0.1, 0.9, (4, interpolation.N_BUCKETS))


def build_reference_scorer(training_texts, order=3):
    def extract_ngrams(text):
        tokens = ["start"] * order + words(text) + ["end"]
        ends = range(order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    training_ngrams = [
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    ]
    counts = Counter(training_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in training_ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def score(text):
        ngrams_by_token = extract_ngrams(text)
        base_score = 0
        model_score = 0
        for ngrams in ngrams_by_token:
            base_score += math.log10(
                (counts[ngrams[0]] + 1) / (context_counts[()] + vocab_size + 1)
            )
            prob = 1 / (vocab_size + 1)
            for bucket_weights, ngram in zip(WEIGHTS, ngrams):
                if context_count := context_counts[ngram[:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    prob = weight * counts[ngram] / context_count + (1 - weight) * prob
            model_score += math.log10(prob)
        n_known = sum(ngrams[0] in counts for ngrams in ngrams_by_token)
        return pytest.approx(
            (
                len(ngrams_by_token),
                n_known,
                context_counts[()],
                base_score,
                model_score,
            ),
            rel=1e-10,
        )

    return score


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_across_blocks(table, order):
    rng = random.Random(order)
    texts = [generate_text(rng, rng.randrange(60), ["ba", "De"]) for _ in range(200)]
    documents = table(TEXT_SCHEMA, enumerate(texts)).repartition(3)
    scores = score_documents(
        documents, F.col("doc_id") < 150, order, WEIGHTS, block_bytes=9000
    )
    reference_score = build_reference_scorer(texts[:150], order)
    rows = collect_by_doc_id(scores)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].trained_on == (doc_id < 150)
        assert rows[doc_id][2:] == reference_score(text)


def test_weights_are_fitted_on_leave_one_document_out_counts(table, monkeypatch):
    rng, event_counts = random.Random(3), Counter()
    texts = [generate_text(rng, rng.randrange(25), ["ba", "de"]) for _ in range(40)]

    def fake_fit_weights(events, n, *_):
        event_counts.update(dict(zip(events.tolist(), n.tolist())))
        return WEIGHTS

    monkeypatch.setattr(interpolated_lm, "_TUNING_STRIDE", 1)
    monkeypatch.setattr(interpolation, "fit_weights", fake_fit_weights)
    score_documents(table(TEXT_SCHEMA, enumerate(texts)), order=2)

    expected = Counter()
    doc_bigrams = [list(pairwise(["start", *words(text), "end"])) for text in texts]
    for held_out_id, held_out in enumerate(doc_bigrams):
        training = [
            bigram
            for doc_id, bigrams in enumerate(doc_bigrams)
            if doc_id != held_out_id
            for bigram in bigrams
        ]
        prev_tokens, next_tokens = zip(*training)
        for prev_token, token in held_out:
            counts = np.array(
                [[next_tokens.count(token)], [training.count((prev_token, token))]]
            )
            context_counts = np.array(
                [[len(training)], [prev_tokens.count(prev_token)]]
            )
            expected[
                interpolation.quantise_events(list(counts), list(context_counts)).item()
            ] += 1
    assert event_counts == expected


def test_expectation_maximisation_recovers_known_mixture_weights():
    # With four equally frequent words, a bigram weight of 0.2 for a rare context and 0.8 for a
    # frequent one means the predicted word follows 40% and 85% of the time, respectively.
    counts = [np.full(4, 256), np.array([2, 0, 64, 0])]
    context_counts = [np.full(4, 1024), np.array([2, 2, 64, 64])]
    event_counts = np.array([4000, 6000, 8500, 1500])
    weights = interpolation.fit_weights(
        interpolation.quantise_events(counts, context_counts), event_counts, 2, 10**6
    )
    assert weights[1, [2, 7]] == pytest.approx([0.2, 0.8], abs=0.01)


@pytest.mark.parametrize("structured", [True, False])
def test_learned_weights_use_context_only_when_predictive(table, structured):
    rng = random.Random(5)
    phrases = [generate_text(rng, 8 if structured else 1) for _ in range(300)]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(300)]
    scores = score_documents(
        table(TEXT_SCHEMA, enumerate(texts)), F.col("doc_id") < 250
    )
    ratio = (
        scores.where(~F.col("trained_on"))
        .agg(F.sum("score") / F.sum("base_score"))
        .first()[0]
    )
    assert ratio < 0.3 if structured else 0.98 < ratio < 1.02


def test_edge_case_rows(odd_documents):
    rows = odd_documents.collect()
    reference_score = build_reference_scorer(
        [row.text for row in rows if row.doc_id not in (None, 5)]
    )
    scores = score_documents(
        odd_documents, F.col("doc_id") != 5, weights=WEIGHTS
    ).collect()
    assert Counter(score.doc_id for score in scores) == Counter(
        row.doc_id for row in rows
    )
    for row in rows:
        assert reference_score(row.text) in [
            score[2:] for score in scores if score.doc_id == row.doc_id
        ]


def test_empty_input_and_empty_training_set(table, no_documents):
    assert score_documents(no_documents).collect() == []
    untrained_scores = score_documents(table(TEXT_SCHEMA, [(1, "a b")]), F.lit(False))
    assert untrained_scores.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]


def test_job_outperforms_baseline_on_held_out_documents(spark):
    texts = read_shared_column("documents", "text", "sf0.001")
    rows = collect_by_doc_id(jobs.language_model_scores(spark, data_dir("sf0.001")))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_score = build_reference_scorer(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], order=1
    )
    for doc_id, text in texts.items():
        assert rows[doc_id].held_out == (doc_id in held_out_ids)
        assert rows[doc_id][2:6] == pytest.approx(
            reference_score(text).expected[:4], rel=1e-10
        )
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )
