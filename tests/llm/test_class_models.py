"""Test partitioned Kneser-Ney models against a dict-based reference. "grobnik" is a made-up insult."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from hitparade.llm.class_models import BYTES, N_FOLDS, VIEWS, fit_class_models
from hitparade.llm.kernels.kneser_ney import DISCOUNT, EVIDENCE
from tests.llm.support import TEXT_SCHEMA, collect_by_doc_id, generate_text


def extract_ngrams(view, text):
    symbols = [*f"    {text} ".encode()] if view is BYTES else [None, *text.split()]
    return [
        tuple(symbols[end - view.order : end])
        for end in range(view.order, len(symbols) + 1)
    ]


class ReferenceModels:
    def __init__(self, view, rows):
        self.view = view
        self.holders = defaultdict(Counter)
        self.followers = defaultdict(dict)
        for text, label, _ in rows:
            for ngram in {
                ngram[n:]
                for ngram in extract_ngrams(view, text)
                for n in range(view.order + 1)
            }:
                self.holders[ngram][label] += 1
        continuation_counts = Counter(ngram[1:] for ngram in self.holders)
        for ngram in self.holders.keys() - {()}:
            is_highest_order = len(ngram) == view.order
            count = (
                self.holders[ngram].total()
                if is_highest_order
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram] = count

    @cache
    def share(self, ngram):
        n_nontoxic = self.holders[ngram][False]
        n_toxic = self.holders[ngram][True]
        if not ngram:
            return (n_toxic + 0.5) / (n_toxic + n_nontoxic + 1)
        prior = self.share(ngram[1:])
        estimate = min(
            max((n_toxic + prior / 2) / (n_toxic + n_nontoxic + 0.5), 1e-6), 1 - 1e-6
        )
        gain = n_toxic * math.log(estimate / prior)
        gain += n_nontoxic * math.log((1 - estimate) / (1 - prior))
        return prior + (estimate - prior) / (1 + math.exp(2 * (EVIDENCE - gain)))

    @cache
    def chance(self, ngram, label):
        if not ngram:
            return 0.5**self.view.symbol_bits
        backoff_prob = self.chance(ngram[1:], label)
        successors = self.followers.get(ngram[:-1])
        if not successors:
            return backoff_prob
        class_shares = {
            successor: self.share(successor) if label else 1 - self.share(successor)
            for successor in successors
        }
        total = sum(
            count * class_shares[successor] for successor, count in successors.items()
        )
        discounted_count = (
            (successors[ngram] - DISCOUNT) * class_shares[ngram]
            if ngram in successors
            else 0
        )
        return (
            discounted_count + DISCOUNT * sum(class_shares.values()) * backoff_prob
        ) / total

    def margin(self, text):
        ratios = [
            self.chance(g, True) / self.chance(g, False)
            for g in extract_ngrams(self.view, text)
        ]
        return sum(map(math.log, ratios)) / len(ratios)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = (
        f"{generate_text(rng, 12)}{' you grobnik' * (n < 30)} {generate_text(rng, 8)}"
        for n in range(120)
    )
    return [(text, n < 33, n % N_FOLDS) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def models(table, rows):
    return fit_class_models(table("text string, label boolean, fold int", rows))


@pytest.mark.parametrize(
    ("without_fold", "part_bytes"), [(N_FOLDS, 100_000), (1, 2**27)]
)
def test_margins_match_reference_models(table, rows, models, without_fold, part_bytes):
    rng = random.Random(2)
    texts = [row[0] for row in rows[::9]] + [
        generate_text(rng, 15),
        "grobniks",
        "x",
        "ünseen wörds",
    ]
    texts = [text for text, _, fold in rows if fold == without_fold] or texts
    reference_models = [
        ReferenceModels(view, [row for row in rows if row[2] != without_fold])
        for view in VIEWS
    ]
    actual = collect_by_doc_id(
        models.with_margins(
            table(TEXT_SCHEMA, enumerate(texts)), without_fold, part_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].margins == pytest.approx(
            [model.margin(text) for model in reference_models], abs=1e-6
        )


def test_every_ngram_and_context_has_one_weight(rows, models):
    reference_models = [ReferenceModels(view, rows) for view in VIEWS]
    n_expected = sum(
        len(model.holders) - 1 + len(model.followers) - 1 for model in reference_models
    )
    assert (
        models.weights.count()
        == models.weights.select("key").distinct().count()
        == n_expected
    )


@pytest.mark.parametrize(
    "context", [b"the ", b"grob", b" gro", b"zzba", b"\xff\xfe\xfd\xfc"]
)
def test_kneser_ney_probabilities_are_positive_and_sum_to_one(rows, context):
    reference_model = ReferenceModels(BYTES, rows)
    for label in (False, True):
        probabilities = [
            reference_model.chance((*context, byte), label) for byte in range(256)
        ]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
