"""Toxicity classification with class-conditional Kneser-Ney models of toxic and non-toxic text.

A text's margin is its toxic minus its non-toxic log-likelihood, normalised by length. It is
computed at word level, to match known insults, and at byte level, to catch unseen variants.
Both classes share the backoff counts for rare n-grams (``class_models``). Platt scaling, fitted
on out-of-fold margins, converts the margins to a probability (Platt, "Probabilistic outputs for
support vector machines", 1999).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.class_models import N_FOLDS, VIEWS, ClassModels, fit_class_models
from hitparade.llm.corpus import unpack_row, training_sample, pack_row
from hitparade.llm.kernels.fitting import minimise_adam, sigmoid
from hitparade.llm.lookups import PART_BYTES
from hitparade.llm.tasks import sanitize_text
from hitparade.sources.scratch import materialize, release, temporary_tables

MAX_TRAINING_ROWS = 10_000


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of margins. Their long tails are compressed beyond ``unit`` by asinh."""

    usual: np.ndarray
    unit: np.ndarray
    curve: np.ndarray

    @staticmethod
    def fit(
        margins: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
    ) -> "Calibration":
        """Fit on labelled margins, weighting the classes to match ``toxic_prior``."""
        zeros = np.zeros(margins.shape[1])
        if is_toxic.all() or not is_toxic.any():
            return Calibration(
                zeros, zeros + 1, np.append(zeros, 5 if is_toxic.any() else -5)
            )
        baseline = np.median(margins[~is_toxic], axis=0)
        scale = np.abs(margins[is_toxic] - baseline).mean(axis=0) / 8 + 1e-9
        features = np.column_stack(
            [np.arcsinh((margins - baseline) / scale), np.ones(len(margins))]
        )
        n_toxic = is_toxic.sum()
        n_non_toxic = (~is_toxic).sum()
        targets = np.where(
            is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
        )
        weights = np.where(
            is_toxic, toxic_prior / n_toxic, (1 - toxic_prior) / n_non_toxic
        )

        def gradient(coefficients: np.ndarray) -> np.ndarray:
            return (weights * (sigmoid(features @ coefficients) - targets)) @ features

        return Calibration(
            baseline, scale, minimise_adam(gradient, np.append(zeros, 0))
        )

    def probability(self, margins: Column) -> Column:
        """Return the toxicity probability for an array of margins, or 0 if any is NaN."""
        terms = zip(self.usual.tolist(), self.unit.tolist(), self.curve.tolist())
        log_odds = float(self.curve[-1])
        for view, (baseline, scale, weight) in enumerate(terms):
            log_odds += F.asinh((margins[view] - baseline) / scale) * weight
        return F.nanvl(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


@dataclass(frozen=True)
class ToxicityClassifier:
    """The language models, stored as a scratch table, and their calibration."""

    models: ClassModels
    calibration: Calibration


def score_toxicity(
    documents: DataFrame, classifier: ToxicityClassifier, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add or replace a ``score`` column from 0 (non-toxic) to 1 (toxic), without a shuffle.

    Each row, including duplicates, is scored independently on its full ``text``. A task needs
    memory of about 30 times the size of its longest text. Null texts and texts with no words
    score 0, and empty input gives empty output. The texts are scanned once per ``part_bytes`` of
    model data.
    """
    df = documents.select(pack_row(documents), sanitize_text().alias("text"))
    df = classifier.models.with_margins(df, part_bytes=part_bytes)
    return unpack_row(
        df, {"score": classifier.calibration.probability(F.col("margins"))}
    )


def fit_toxicity_classifier(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityClassifier:
    """Train a toxicity classifier on up to ``max_rows / 2`` documents per class.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). The models keep every n-gram of the
    sampled texts. Incomplete and duplicate labels are ignored, and texts are deduplicated. If only
    one class is labelled, the classifier always predicts it; with no labels, it predicts non-toxic.
    """
    labels = labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("label"))
    toxic_prior = labels.agg(F.avg(F.col("label").cast("int"))).first()[0]
    sample = (
        training_sample(documents, labels, max_rows).select("label", "text").distinct()
    )
    sample = materialize(
        sample.withColumn("fold", F.pmod(F.hash("text"), N_FOLDS)), "sample"
    )
    models = fit_class_models(sample)
    held_out = sorted(
        row
        for fold in range(N_FOLDS)
        for row in _out_of_fold_margins(sample, models, fold)
    )
    release(sample)
    held_out = np.array(held_out).reshape(-1, 1 + len(VIEWS))
    return ToxicityClassifier(
        models, Calibration.fit(held_out[:, 1:], held_out[:, 0] > 0, toxic_prior)
    )


def _out_of_fold_margins(
    sample: DataFrame, models: ClassModels, fold: int
) -> list[tuple]:
    """Return one fold's labels and margins, scored by models trained on the other folds."""
    with temporary_tables(sample.sparkSession):
        scored = models.with_margins(
            sample.where(F.col("fold") == fold), without_fold=fold
        )
        rows = (
            scored.where(~F.isnan(F.col("margins")[0]))
            .select("label", "margins")
            .collect()
        )
    return [(label, *margins) for label, margins in rows]
