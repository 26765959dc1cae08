"""Two interpolated Kneser-Ney language models, one per class, with shared counts.

Each n-gram's count is split between the classes. If its document frequencies give enough evidence
that its class distribution differs from its suffix's, the split follows those frequencies.
Otherwise it inherits the suffix's split. A rare phrase with an insult thus inherits from the
insult, and a rare harmless word is equally likely under both models instead of adding noise.

Only the likelihood ratio of the two models is needed. Its logarithm is a sum of weights: a backoff
weight for each known context preceding a symbol, and a correction for each known n-gram ending in
that symbol. The score can therefore be aggregated from partial sums.
"""

from dataclasses import dataclass

import numpy as np

from hitparade.llm.kernels.fitting import sigmoid
from hitparade.llm.kernels.ragged import Ragged, run_offsets

DISCOUNT = 0.75

# Log-likelihood gain at which an n-gram's observed and inherited splits are weighted equally.
EVIDENCE = 7.0

# Number of low bits of a weight key that hold the n-gram. The higher bits encode its type.
_GRAM_BITS = 56


@dataclass(frozen=True)
class SymbolView:
    """A symbol encoding of text. N-grams are packed into integers, last symbol in the low bits."""

    number: int
    symbol_bits: int
    order: int

    def suffixes(self, ngrams: np.ndarray, n: int) -> np.ndarray:
        """Return the last ``n`` symbols of each n-gram."""
        return ngrams & (2 ** (n * self.symbol_bits) - 1)

    def contexts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram without its last symbol."""
        return ngrams >> self.symbol_bits

    def keys(self, ngrams: np.ndarray, n: int, as_context: bool = False) -> np.ndarray:
        """Return the weight lookup keys for n-grams of order ``n``."""
        return ngrams | ((16 * self.number + 2 * n + as_context) << _GRAM_BITS)


@dataclass(frozen=True)
class NgramCounts:
    """Sorted n-grams of one order, with Kneser-Ney counts and per-class document frequencies."""

    grams: np.ndarray
    counts: np.ndarray
    holders: np.ndarray


def class_shares(doc_freqs: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    """Return the fraction of each n-gram's count assigned to class 1."""
    observed = (doc_freqs[:, 1] + 0.5 * prior) / (doc_freqs.sum(axis=1) + 0.5)
    observed = np.clip(observed, 1e-6, 1 - 1e-6)
    gain = doc_freqs[:, 1] * np.log(observed / prior)
    gain += doc_freqs[:, 0] * np.log((1 - observed) / (1 - prior))
    return prior + sigmoid(2 * (gain - EVIDENCE)) * (observed - prior)


def masses(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return each n-gram's per-class contribution to its context's total count and type count."""
    by_class = np.column_stack([1 - shares, shares])
    return np.stack([counts[:, None] * by_class, by_class], axis=1)


def backoff_weights(context_masses: np.ndarray) -> np.ndarray:
    """Compute each context's backoff weight from the summed ``masses`` of its n-grams."""
    return _log_ratios(context_masses[:, 1] / context_masses[:, 0])


def weights(
    view: SymbolView,
    orders: list[NgramCounts],
    class_prior: float,
    unigram_masses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute keys and weights for n-grams and their contexts, given counts from unigrams up.

    The input must include each n-gram's suffixes and, above unigrams, all n-grams with the same
    context. The empty context is too large for that, so its totals are passed as
    ``unigram_masses`` and its weight is omitted.
    """
    keys, log_weights = [], []
    lower_ngrams = np.zeros(1, np.int64)
    shares = np.array([class_prior])
    probs = np.full((1, 2), 0.5**view.symbol_bits)
    for n, order in enumerate(orders, 1):
        suffix_idx = lower_ngrams.searchsorted(view.suffixes(order.grams, n - 1))
        shares = class_shares(order.holders, shares[suffix_idx])
        lower_probs = probs[suffix_idx]
        mass = masses(order.counts, shares)
        totals = unigram_masses[None]
        if n > 1:
            contexts = view.contexts(order.grams)
            runs = Ragged(contexts, run_offsets(contexts))
            totals = np.add.reduceat(mass, runs.starts)
            keys.append(view.keys(contexts[runs.starts], n - 1, as_context=True))
            log_weights.append(backoff_weights(totals))
            totals = totals[runs.rows()]
        probs = (
            mass[:, 0] - DISCOUNT * (mass[:, 1] - totals[:, 1] * lower_probs)
        ) / totals[:, 0]
        keys.append(view.keys(order.grams, n))
        log_weights.append(
            _log_ratios(probs) - _log_ratios(lower_probs) - backoff_weights(totals)
        )
        lower_ngrams = order.grams
    return np.concatenate(keys), np.concatenate(log_weights)


def _log_ratios(by_class: np.ndarray) -> np.ndarray:
    return np.log(by_class[:, 1] / by_class[:, 0])
