"""Positive-unlabelled (PU) learning of a linear classifier.

Unlabelled rows are a mixture of positives, with proportion ``prior``, and negatives. Since no
negatives are labelled, their loss is estimated as the unlabelled loss minus ``prior`` times the
loss on positives. A negative estimate indicates overfitting and is clamped to zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017). The prior comes from
best bin estimation (Garg et al., "Mixture proportion estimation and PU learning", NeurIPS
2021).

Positives are held in memory. The unlabelled data can be arbitrarily large, as it is accessed only
through sums that a ``SumAggregator`` computes in one full pass per call.
"""

from collections.abc import Callable

import numpy as np

from hitparade.llm.kernels.fitting import sigmoid

# Applies a function to the feature matrix of each batch of rows and sums the resulting arrays.
SumAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]

PENALTY = 0.002
PRIOR_UNCERTAINTY = 0.1

_N_FOLDS = 5

# Histogram bin edges for ranking scores, in standard deviations from the mean.
_RANK_EDGES = np.linspace(-8, 8, 4095)

_MAX_STEPS = 15
_STEP_SIZES = 2.0 ** np.arange(-4, 4)
_TOLERANCE = 1e-5


def fit(positives: np.ndarray, aggregate: SumAggregator) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk and return the coefficients (intercept last) and the prior."""
    x_pos = _add_intercept(positives)
    if len(x_pos):
        moments = aggregate(_moments)
        gram = moments[:-_N_FOLDS]
        fold_sums = moments[-_N_FOLDS:]
    if not len(x_pos) or not gram[-1, -1]:
        return np.append(np.zeros(positives.shape[1]), 5.0), 1.0

    # Fit one ranker per held-out fold, plus a final ranker on all rows.
    folds = _assign_folds(positives)
    sums = fold_sums.sum(axis=0) - np.pad(fold_sums, [(0, 1), (0, 0)])
    rankers = np.array(
        [
            _fit_ranking_direction(x_pos[folds != n], sums[n], gram)
            for n in range(_N_FOLDS + 1)
        ]
    )

    def build_histograms(rows: np.ndarray) -> np.ndarray:
        bins = _RANK_EDGES.searchsorted(_add_intercept(rows) @ rankers.T)
        selected_bins = bins[np.arange(len(rows)), _assign_folds(rows)], bins[:, -1]
        return np.array(
            [np.bincount(ids, minlength=len(_RANK_EDGES) + 1) for ids in selected_bins]
        )

    held_out_hist, full_hist = aggregate(build_histograms)
    prior = best_bin_prior(build_histograms(positives)[0], held_out_hist)

    # The loss saturates far from the boundary, so initialise it at the expected negative fraction.
    threshold_bin = np.cumsum(full_hist[:-2]).searchsorted(
        (1 - prior) * full_hist.sum(), "right"
    )
    initial_model = rankers[-1] - np.append(
        np.zeros(positives.shape[1]), _RANK_EDGES[threshold_bin]
    )
    return (
        _minimise_risk(initial_model, positives, aggregate, full_hist.sum(), prior),
        prior,
    )


def _add_intercept(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def _assign_folds(rows: np.ndarray) -> np.ndarray:
    """Assign folds by hashing features, so duplicate rows share a fold whether labelled or not."""
    return (np.ascontiguousarray(rows).view(np.uint8).sum(axis=1) % _N_FOLDS).astype(
        np.int64
    )


def _moments(rows: np.ndarray) -> np.ndarray:
    """Return the Gram matrix stacked above the per-fold feature sums."""
    design = _add_intercept(rows)
    return (
        np.vstack([design.T, np.equal.outer(range(_N_FOLDS), _assign_folds(rows))])
        @ design
    )


def _fit_ranking_direction(
    x_pos: np.ndarray, mixture_sums: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Fit a linear discriminant between positives and the mixture, using the positives' covariance.

    The result is standardised so that scores over all unlabelled rows have mean 0 and variance 1.
    """
    if not len(x_pos) or not mixture_sums[-1]:
        return np.zeros(len(mixture_sums))
    mean = x_pos.mean(axis=0)
    covariance = (x_pos - mean).T @ (x_pos - mean) / len(x_pos)
    ridge = (np.trace(covariance) + 1e-3) / len(x_pos) ** 0.5 * np.eye(len(mean))
    direction = np.linalg.solve(
        covariance + ridge, mean - mixture_sums / mixture_sums[-1]
    )
    direction[-1] -= direction @ gram[-1] / gram[-1, -1]
    return direction / max(direction @ gram @ direction / gram[-1, -1], 1e-12) ** 0.5


def best_bin_prior(pos_hist: np.ndarray, mixture_hist: np.ndarray) -> float:
    """Estimate the positive class prior from score histograms of positive and unlabelled rows.

    Above a threshold that excludes all negatives, the unlabelled tail fraction is the prior times
    the positive one. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    pos_tail, mixture_tail = (
        np.cumsum(hist[::-1]) / hist.sum() for hist in (pos_hist, mixture_hist)
    )
    pos_tail, mixture_tail = pos_tail[pos_tail > 0], mixture_tail[pos_tail > 0]
    margin = sum(
        np.sqrt(np.log(4 / PRIOR_UNCERTAINTY) / (2 * hist.sum()))
        for hist in (pos_hist, mixture_hist)
    )
    best = np.argmin((mixture_tail + margin) / pos_tail)
    return float(min(mixture_tail[best] / pos_tail[best], 1))


def _minimise_risk(
    model: np.ndarray,
    positives: np.ndarray,
    aggregate: SumAggregator,
    n_rows: float,
    prior: float,
) -> np.ndarray:
    """Minimise the sigmoid-loss risk by Newton's method, evaluating several step sizes per pass.

    Each step minimises a quadratic approximation with the negative-class risk clamped at zero. That
    term's gradient is applied in full, ignored, or scaled just enough to bring the term to zero.
    """
    penalty = np.append(np.full(len(model) - 1, PENALTY / len(positives) ** 0.5), 0)
    step, best_risk = np.zeros_like(model), np.inf
    for _ in range(_MAX_STEPS):
        trials = model + np.append(0, _STEP_SIZES)[:, None] * step
        terms_fn = _score_terms(trials, bending_at=model + step)
        pos_terms = prior * terms_fn(positives) / len(positives)
        mixture_terms = aggregate(terms_fn) / n_rows
        pos_scores = pos_terms[: len(trials), 0]
        neg_risks = (mixture_terms - pos_terms)[: len(trials), 0]
        risks = prior - pos_scores + np.maximum(neg_risks, 0) + trials**2 @ penalty / 2
        best = np.argmin(risks)
        model = trials[best]
        if best and best_risk - risks[best] < _TOLERANCE:
            break
        best_risk = risks[best]

        grad = penalty * model - pos_terms[best, 1:]
        neg_risk_grad = (mixture_terms - pos_terms)[best, 1:]
        hessian = (mixture_terms + pos_terms)[len(trials) :, 1:] + np.diag(
            penalty + 1e-6
        )
        step, neg_risk_step = -np.linalg.solve(
            hessian, np.column_stack([grad, neg_risk_grad])
        ).T
        multiplier = (neg_risks[best] + neg_risk_grad @ step) / max(
            -neg_risk_grad @ neg_risk_step, 1e-30
        )
        step += np.clip(multiplier, 0, 1) * neg_risk_step
    return model


def _score_terms(
    models: np.ndarray, bending_at: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes each model's score sum and its gradient.

    A bound on the Hessian, evaluated at ``bending_at``, is stacked below the per-model rows.
    """

    def compute_terms(rows: np.ndarray) -> np.ndarray:
        rows = _add_intercept(rows)
        scores = sigmoid(rows @ models.T)
        hessian_scores = sigmoid(rows @ bending_at)
        weighted = rows * np.sqrt(hessian_scores * (1 - hessian_scores))[:, None]
        derivatives = np.vstack(
            [(scores * (1 - scores)).T @ rows, weighted.T @ weighted]
        )
        return np.column_stack(
            [np.pad(scores.sum(axis=0), (0, rows.shape[1])), derivatives]
        )

    return compute_terms
