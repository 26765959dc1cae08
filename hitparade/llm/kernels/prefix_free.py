"""Suffix array construction for repetitive texts using prefix-free parsing.

A rolling hash marks some windows of a text as triggers. A phrase runs from one trigger through the
next, so no phrase suffix longer than a window is a proper prefix of another. Text suffixes can
therefore be ordered by their phrase suffixes, with ties broken by the phrase sequences that
follow. Only the dictionary of distinct phrases and the parse need suffix sorting
(Boucher et al., "Prefix-free parsing for building big BWTs", WABI 2018).
"""

import numpy as np

from hitparade.llm.kernels.hashing import GOLDEN_GAMMA, sliding_uint64
from hitparade.llm.kernels.ragged import Ragged, run_start_mask, expand_spans

WINDOW = 8

_KEY_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [256**8 - 256 ** (8 - n) for n in range(_KEY_BYTES + 1)], np.uint64
)


def parse_phrases(texts: Ragged, spacing: int) -> tuple[Ragged, np.ndarray]:
    """Return phrase start offsets per text, about ``spacing`` bytes apart, and flat end offsets."""
    # Read each window as a base-256 integer and apply a multiplicative hash.
    is_start = (
        sliding_uint64(texts.values)[:-1] * GOLDEN_GAMMA > 2**64 - 2**64 // spacing
    )
    for end_distance in range(1, WINDOW):
        is_start[texts.ends[texts.ends >= end_distance] - end_distance] = False
    is_start[texts.starts[texts.lengths > 0]] = True
    starts = np.flatnonzero(is_start)
    phrases = Ragged(starts, np.searchsorted(starts, texts.offsets))
    next_starts = np.append(starts, len(texts.values))[1:]
    return phrases, np.minimum(next_starts + WINDOW, phrases.each(texts.ends))


def sorted_windows(
    texts: Ragged, length: int, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of suffixes with at least ``length`` bytes, sorted to that depth.

    Also return whether each entry after the first shares a ``length``-byte prefix with the previous.
    """
    phrases, ends = parse_phrases(texts, spacing)
    starts = phrases.values
    encoded = (
        Ragged.from_spans(texts.values, starts, ends).to_arrow().dictionary_encode()
    )
    dictionary = Ragged.from_arrow(encoded.dictionary)
    entry_starts = dictionary.starts[encoded.indices.to_numpy()]
    dictionary_ranks = _byte_suffix_ranks(dictionary, length)

    parse_ranks = _suffix_ranks(
        dictionary_ranks[entry_starts], _suffix_lengths(phrases), 1, length
    )
    parse_order = np.argsort(parse_ranks)
    inverse_order = np.append(np.argsort(parse_order), 0)

    windows = expand_spans(texts.starts, np.maximum(texts.lengths - length + 1, 0))
    phrase_idx = np.searchsorted(starts, windows, "right") - 1
    suffix_ranks = dictionary_ranks[
        entry_starts[phrase_idx] + windows - starts[phrase_idx]
    ]
    order = np.argsort(suffix_ranks << 32 | inverse_order[phrase_idx + 1])
    windows = windows[order]
    phrase_idx = phrase_idx[order]

    # For neighbours with equal phrase suffixes, the longest common prefix (LCP) is that suffix
    # extended by the LCP of the following parse suffixes.
    suffix_lengths = (ends[phrase_idx] - windows)[1:]
    is_equal = ~run_start_mask(suffix_ranks[order])[1:]
    pending = np.flatnonzero(is_equal & (suffix_lengths < length))
    max_lengths = np.minimum(phrases.each(texts.ends) - starts, length)[parse_order]
    lcp = _adjacent_lcp_lengths(texts.values, starts[parse_order], max_lengths)
    left = inverse_order[phrase_idx[pending] + 1]
    right = inverse_order[phrase_idx[pending + 1] + 1]
    is_equal[pending] = (
        suffix_lengths[pending] - WINDOW + _range_minima(lcp, left, right) >= length
    )
    return windows, is_equal


def _suffix_lengths(rows: Ragged) -> np.ndarray:
    return rows.each(rows.ends) - np.arange(len(rows.values))


def _byte_suffix_ranks(strings: Ragged, depth: int) -> np.ndarray:
    lengths = _suffix_lengths(strings)
    n_bytes = np.minimum(lengths, _KEY_BYTES)
    keys = sliding_uint64(strings.values, ">")[:-1] & _HIGH_BYTE_MASKS[
        n_bytes
    ] | n_bytes.view(np.uint64)
    return _suffix_ranks(keys, lengths, _KEY_BYTES, depth)


def _suffix_ranks(
    keys: np.ndarray, lengths: np.ndarray, key_depth: int, depth: int
) -> np.ndarray:
    """Rank suffixes by their first ``depth`` symbols, given ``keys`` for the first ``key_depth``.

    Uses prefix doubling, re-sorting only ties. Equal suffixes get equal ranks.
    """
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied, is_run_start, positions = (
            tied[order],
            run_start_mask(keys[order]),
            np.arange(len(tied)),
        )
        prev_ranks = ranks[tied]
        prev_run_starts = np.maximum.accumulate(positions * run_start_mask(prev_ranks))
        ranks[tied] = (
            prev_ranks
            + np.maximum.accumulate(positions * is_run_start)
            - prev_run_starts
        )
        if key_depth >= depth:
            break
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = tied[lengths[tied] >= key_depth]
        step = min(key_depth, depth - key_depth)
        shifted_ranks = (ranks.take(tied + step, mode="clip") + 1) * (
            lengths[tied] > step
        )
        keys = ranks[tied] << 32 | shifted_ranks
        key_depth = key_depth + step
    return ranks


def _adjacent_lcp_lengths(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each string ``data[start:][:length]`` and the next one."""
    words = sliding_uint64(data)
    limits = np.minimum(lengths[:-1], lengths[1:])
    lcp = np.zeros(len(limits), np.int64)
    active = np.arange(len(limits))
    while len(active):
        diff_bits = (
            words[starts[active] + lcp[active]]
            ^ words[starts[active + 1] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        active = active[(diff_bits == 0) & (lcp[active] < limits[active])]
    return np.minimum(lcp, limits)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]`` from two overlapping power-of-two ranges."""
    minima, width = np.zeros(len(starts), np.int64), 1
    pending = np.arange(len(starts))
    while len(pending):
        is_covered = ends[pending] - starts[pending] < 2 * width
        queries = pending[is_covered]
        pending = pending[~is_covered]
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
