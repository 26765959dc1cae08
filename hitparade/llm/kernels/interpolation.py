"""Interpolate maximum-likelihood n-gram estimates and fit the interpolation weights.

``counts`` and ``contexts`` hold one array per order, starting with unigrams. For each token, they
give the count of its n-gram and the count of that n-gram's context, respectively.
"""

import numpy as np

MAX_ORDER = 4

# Bits per field. For each order, an event packs a context bucket and a quantised probability level.
_BITS = 6
N_BUCKETS = 2**_BITS
_UNSEEN = N_BUCKETS - 1

_MAX_STEPS = 200
_TOLERANCE = 1e-4

# Pseudo-count that shrinks each bucket's weight towards the overall weight of its order.
_PRIOR_TOKENS = 2


def buckets(contexts: np.ndarray) -> np.ndarray:
    """Bucket context counts by bit length. Bucket 0 holds unseen contexts and has zero weight."""
    return np.frexp(contexts)[1]


def probabilities(
    counts: list[np.ndarray],
    contexts: list[np.ndarray],
    n_types: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each token's probability, with one extra vocabulary entry for all unseen words."""
    probs = 1 / (n_types + 1)
    for count, context, bucket_weights in zip(counts, contexts, weights):
        weight = bucket_weights[buckets(context)] * (context > 0)
        probs = weight * count / np.maximum(context, 1) + (1 - weight) * probs
    return probs


def quantise_events(counts: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
    """Bit-pack each token's buckets and estimates, rounding the estimates to powers of two.

    The number of distinct events is bounded by the bit length of the counts, not the corpus size.
    """
    packed = np.zeros(len(counts[0]), np.int64)
    for count, context in zip(reversed(counts), reversed(contexts)):
        level = np.rint(np.log2(np.maximum(context, 1) / np.maximum(count, 1))).astype(
            np.int64
        )
        packed = (packed << _BITS | buckets(context)) << _BITS | np.where(
            count, level, _UNSEEN
        )
    return packed


def fit_weights(
    events: np.ndarray, n: np.ndarray, order: int, n_types: int
) -> np.ndarray:
    """Fit weights per order and bucket by EM on held-out ``events`` with frequencies ``n``."""
    fields = [events >> _BITS * i & _UNSEEN for i in range(2 * order)]
    estimates = [np.where(level == _UNSEEN, 0, 0.5**level) for level in fields[::2]]
    bucket_ids = fields[1::2]
    weights = np.full((order, N_BUCKETS), 0.5)
    weights[:, 0] = 0
    for _ in range(_MAX_STEPS):
        prev_weights = weights.copy()
        weighted, probs = [], [1 / (n_types + 1)]
        for k in range(order):
            weight = weights[k, bucket_ids[k]]
            weighted.append(weight * estimates[k])
            probs.append(weighted[k] + (1 - weight) * probs[k])

        # Assign expected counts to each order, highest first; the remainder goes to lower orders.
        remaining = n.astype(np.float64)
        for k in reversed(range(order)):
            expected = remaining * weighted[k] / probs[k + 1]
            assigned, total = (
                np.bincount(bucket_ids[k], x, N_BUCKETS) for x in (expected, remaining)
            )
            prior = (assigned[1:].sum() + 1) / (total[1:].sum() + 2)
            weights[k, 1:] = (assigned[1:] + _PRIOR_TOKENS * prior) / (
                total[1:] + _PRIOR_TOKENS
            )
            remaining = remaining - expected
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
