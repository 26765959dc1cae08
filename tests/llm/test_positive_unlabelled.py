"""Test positive-unlabelled learning against in-memory references for the risk and class prior."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hitparade.llm import tables
from hitparade.llm.kernels import positive_unlabelled
from hitparade.llm.kernels.positive_unlabelled import (
    PENALTY,
    PRIOR_UNCERTAINTY,
    best_bin_prior,
)
from hitparade.llm.quality import (
    STORAGE_DTYPE,
    extract_features,
    fit_quality_classifier,
)
from tests.llm.support import read_shared_column
from tests.support import data_dir


def reference_risk(model, positives, unlabelled, prior):
    def mean_loss(features, sign):
        return np.mean(1 / (1 + np.exp(sign * (features @ model[:-1] + model[-1]))))

    negative_risk = mean_loss(unlabelled, -1) - prior * mean_loss(positives, -1)
    penalty = PENALTY / math.sqrt(len(positives)) * (model[:-1] @ model[:-1]) / 2
    return prior * mean_loss(positives, 1) + max(negative_risk, 0) + penalty


def test_fitted_risk_is_within_one_percent_of_random_search():
    rng = np.random.default_rng(1)
    positives = rng.normal(0, 0.1, (400, 3))
    unlabelled = rng.normal(0, 0.1, (1200, 3))
    unlabelled[:400] += [0.3, 0.1, 0]
    model, prior = positive_unlabelled.fit(
        positives, lambda compute_terms: compute_terms(unlabelled)
    )
    fitted_risk = best_risk = reference_risk(model, positives, unlabelled, prior)
    for scale in np.geomspace(5, 0.01, 3000):
        candidate = model + rng.normal(0, scale, 4) * [1, 1, 1, 0.2]
        if (
            risk := reference_risk(candidate, positives, unlabelled, prior)
        ) < best_risk:
            model, best_risk = candidate, risk
    assert fitted_risk < 1.01 * best_risk


def test_best_bin_prior_uses_threshold_with_lowest_upper_bound():
    rng = np.random.default_rng(2)
    positive_bins = rng.integers(20, 50, 300)
    unlabelled_bins = rng.integers(0, 50, 900)
    margin = sum(
        math.sqrt(math.log(4 / PRIOR_UNCERTAINTY) / (2 * len(bins)))
        for bins in (positive_bins, unlabelled_bins)
    )
    tail_fractions = [
        (np.mean(positive_bins >= threshold), np.mean(unlabelled_bins >= threshold))
        for threshold in range(50)
    ]
    positive_tail, unlabelled_tail = min(
        tail_fractions, key=lambda tails: (tails[1] + margin) / tails[0]
    )
    prior = best_bin_prior(
        np.bincount(positive_bins, minlength=60),
        np.bincount(unlabelled_bins, minlength=60),
    )
    assert prior == pytest.approx(
        unlabelled_tail / positive_tail
    ) and prior == pytest.approx(0.6, abs=0.05)


def test_distributed_fit_matches_in_memory_fit_on_all_unlabelled_rows(spark, table):
    texts = read_shared_column("documents", "text")
    labels = read_shared_column("labels", "quality")
    positive_ids = [doc_id for doc_id in texts if labels.get(doc_id) == 1][:100]
    documents = tables.read_documents(spark, data_dir("sf0.01")).repartition(5)
    classifier = fit_quality_classifier(
        documents, table("doc_id bigint", zip(positive_ids)), max_rows=100
    )

    features = extract_features(pa.array(texts.values())).astype(STORAGE_DTYPE)
    positives = features[np.isin(list(texts), positive_ids)]
    model, prior = positive_unlabelled.fit(
        positives, lambda compute_terms: compute_terms(features)
    )
    assert classifier.prior == pytest.approx(prior)
    assert [*classifier.weights, classifier.bias] == pytest.approx(model, abs=1e-3)
