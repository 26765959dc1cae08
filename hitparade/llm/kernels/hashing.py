"""Vectorised 64-bit hashing of byte strings and word sequences."""

import numpy as np

from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def bucketize(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets, preserving their sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, regardless of its length."""
    lengths = ends - starts
    n_chunks = np.maximum((lengths + 7) >> 3, 1)
    offsets = lengths_to_offsets(n_chunks)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], n_chunks)
    chunks = sliding_uint64(data)[np.repeat(starts, n_chunks) + 8 * positions]
    chunks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (n_chunks - 1)]
    prefix_sums = np.cumsum(combine_hashes(positions.view(np.uint64), chunks))[
        offsets[1:] - 1
    ]
    return combine_hashes(
        lengths.view(np.uint64), np.diff(prefix_sums, prepend=np.uint64(0))
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each row's shingles of ``width`` words. A shorter, non-empty row yields one shingle."""
    n_words = len(words.values)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    remaining = words.each(words.ends) - np.arange(n_words)
    hashes = words.values
    for shift in range(1, width):
        hashes = combine_hashes(
            hashes, padded[shift : shift + n_words] * (remaining > shift)
        )
    is_shingle_start = remaining >= width
    is_shingle_start[words.starts[words.lengths > 0]] = True
    return words.with_values(hashes).where(is_shingle_start)
