"""Varint encoding of non-negative integers: seven bits per byte, least significant first."""

import numpy as np

from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets

_CONTINUATION_BIT = 128


def encode(values: np.ndarray) -> Ragged:
    """Encode each value as a row of varint bytes."""
    lengths = np.ones(len(values), np.int8)
    for n_bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << n_bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        active = np.flatnonzero(has_more)
        values = values[active] >> 7
        positions = positions[active] + 1
    return Ragged(data, offsets)


def decode(data: np.ndarray) -> np.ndarray:
    """Decode the concatenated varints in ``data``."""
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[positions].astype(np.int64)
    active = np.flatnonzero(data[positions - 1] >= _CONTINUATION_BIT)
    while len(active):
        positions[active] -= 1
        values[active] = (
            values[active] << 7 | data[positions[active]] - _CONTINUATION_BIT
        )
        active = active[data[positions[active] - 1] >= _CONTINUATION_BIT]
    return values
