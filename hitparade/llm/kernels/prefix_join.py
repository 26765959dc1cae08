"""Jaccard similarity joins over a bounded number of sets using adaptive prefix filtering.

Tokens are sorted by ascending frequency. If two sets share ``o`` tokens, then for any ``m <= o``
they share ``m`` among their first ``size - o + m``. A longer prefix costs more lookups but leaves
fewer candidates to verify, so its length is chosen per set (Wang, Li and Feng, "Can we beat the
prefix filtering? An adaptive framework for similarity join and search", SIGMOD 2012).

Tokens unique to one set sort first and never match, so they count towards its size but are not
included in its listed tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets


@dataclass(frozen=True)
class PrefixRule:
    """A Jaccard similarity threshold and the maximum number of prefix matches to require."""

    threshold: Fraction
    max_matches: int

    @staticmethod
    def of(threshold: float, max_matches: int = 1) -> "PrefixRule":
        """Create a rule, converting ``threshold`` to a fraction for exact comparisons."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
            )
        return PrefixRule(Fraction(threshold).limit_denominator(10**6), max_matches)

    def needed_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (sizes + other_sizes) // (numerator + denominator))

    def prefix_lengths(self, sizes: np.ndarray, n_listed: np.ndarray) -> np.ndarray:
        """Count the listed tokens in each single-match prefix. Zero means the set cannot match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return np.clip(n_listed + (-numerator * sizes // denominator) + 1, 0, n_listed)

    def core_lengths(self, sizes: np.ndarray, n_listed: np.ndarray) -> np.ndarray:
        """Return the shorter prefix lengths that suffice to match sets of equal or larger size."""
        return np.clip(n_listed - self.needed_overlap(sizes, sizes) + 1, 0, n_listed)

    def length_partitions(self, sizes: np.ndarray) -> np.ndarray:
        """Partition sets by size so that similar sets fall in the same or adjacent partitions."""
        bounds = [1]
        while bounds[-1] <= sizes.max(initial=0):
            bounds.append(int(bounds[-1] / self.threshold) + 1)
        return np.searchsorted(bounds, sizes, "right")

    def cheapest_matches(
        self, doc_freqs: Ragged, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Choose the number of prefix matches with the lowest estimated cost for each set.

        ``doc_freqs`` counts the sets containing each listed token. Each prefix token reads one
        posting per other set containing it. A candidate accounts for ``m`` of those postings, and
        verifying it costs one step per listed token.
        """
        cum_postings = lengths_to_offsets(doc_freqs.values - 1)
        matches = np.arange(1, self.max_matches + 1)[:, None]
        lengths = prefix_lengths + matches - 1
        ends = doc_freqs.starts + np.minimum(lengths, doc_freqs.lengths)
        costs = (cum_postings[ends] - cum_postings[doc_freqs.starts]) * (
            1 + doc_freqs.lengths / matches
        )
        return np.where(lengths <= doc_freqs.lengths, costs, np.inf).argmin(axis=0) + 1


class PrefixIndex:
    """An inverted index over the prefixes of the sets selected by ``is_indexed``."""

    def __init__(
        self,
        rule: PrefixRule,
        listed: Ragged,
        sizes: np.ndarray,
        is_indexed: np.ndarray,
    ) -> None:
        codes, vocabulary = pd.factorize(listed.values)
        self._rule = rule
        self._sets = listed.with_values(codes)
        self._sizes = sizes
        self._prefixes = rule.prefix_lengths(sizes, listed.lengths)
        self._owners = listed.rows()
        self._in_probe = np.zeros(len(vocabulary), bool)

        # A posting's level is the smallest required match count whose prefix includes it.
        self._levels = listed.places() - listed.each(self._prefixes) + 2
        postings = np.flatnonzero(
            (self._levels <= rule.max_matches) & listed.each(is_indexed)
        )
        lengths = np.bincount(codes[postings], minlength=len(vocabulary))
        self._lists = Ragged(
            postings[np.argsort(codes[postings])], lengths_to_offsets(lengths)
        )

    def candidates(self, probe: int, n_matches: int) -> np.ndarray:
        """Return sets that pass the size and prefix filters for ``probe``, most matches first."""
        prefix = self._sets[probe][: self._prefixes[probe] + n_matches - 1]
        postings = self._lists.take(prefix).values
        hits = np.bincount(self._owners[postings[self._levels[postings] <= n_matches]])
        set_ids = np.flatnonzero(hits >= n_matches)
        max_overlaps = np.minimum(
            self._sets.lengths[set_ids], self._sets.lengths[probe]
        )
        set_ids = set_ids[
            max_overlaps
            >= self._rule.needed_overlap(self._sizes[probe], self._sizes[set_ids])
        ]
        return set_ids[np.argsort(-hits[set_ids], kind="stable")]

    def verify(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold and their exact similarity to ``probe``."""
        candidate_sets = self._sets.take(candidates)
        self._in_probe[self._sets[probe]] = True
        overlaps = candidate_sets.sums(self._in_probe[candidate_sets.values])
        self._in_probe[self._sets[probe]] = False
        probe_size = self._sizes[probe]
        sizes = self._sizes[candidates]
        is_match = overlaps >= self._rule.needed_overlap(probe_size, sizes)
        return (
            candidates[is_match],
            (overlaps / (probe_size + sizes - overlaps))[is_match],
        )

    def connect(
        self, probe: int, candidates: np.ndarray, components: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Merge ``components`` in place, yielding one edge from ``probe`` per merged component.

        Candidates are verified in batches of increasing size, skipping those already connected,
        so a cluster of near-duplicates costs about one verification per member.
        """
        batch_size = 1
        while len(
            candidates := candidates[components[candidates] != components[probe]]
        ):
            matches, similarities = self.verify(probe, candidates[:batch_size])
            matched_components, first_idx = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from zip(matches[first_idx], similarities[first_idx])
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
