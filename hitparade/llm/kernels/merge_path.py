"""Alignment of two tokenizations of the same bytes using merge-path partitioning.

Merging the token end offsets traces a path through the grid of A tokens by B tokens. A binary
search along a diagonal finds where the path crosses it, independently of the rest of the path.
Equally spaced diagonals therefore split the merge into independent chunks of equal work,
regardless of text or token length (Odeh et al., "Merge Path - Parallel merging made simple",
IPDPS Workshops 2012). Each merge step is vectorised across all chunks.
"""

from dataclasses import dataclass

import numpy as np

from hitparade.llm.kernels.ragged import lengths_to_offsets

CHUNK_STEPS = 64


@dataclass(frozen=True)
class Alignment:
    """A token alignment. Each field holds one array for A and one for B.

    ``links`` holds the indices of overlapping tokens, in text order. ``groups`` holds the token
    counts between consecutive boundaries shared by both tokenizations.
    """

    links: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]


def diagonal_intersections(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Count the end offsets from A merged before each diagonal. Ties take A first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_before = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[is_before]] = mid[is_before] + 1
        high[active[~is_before]] = mid[~is_before]
    return low


def align(
    a_ends: np.ndarray, b_ends: np.ndarray, chunk_steps: int = CHUNK_STEPS
) -> Alignment:
    """Align tokens by end offset. Both arrays must strictly increase to the same final offset."""
    n_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, n_steps, chunk_steps)
    a_cursors = diagonal_intersections(a_ends, b_ends, diagonals)
    cursors = np.stack([a_cursors, diagonals - a_cursors])

    # Pad with sentinels because the last chunk can overrun the input. Those steps are discarded.
    padding = np.full(chunk_steps, np.iinfo(np.int64).max)
    a_bounds = np.concatenate([[0], a_ends, padding])
    b_ends = np.concatenate([b_ends, padding])
    group_start, is_boundary = cursors.copy(), np.empty(
        (chunk_steps, len(diagonals)), bool
    )
    emitted = np.empty((chunk_steps, *cursors.shape), np.int32)
    for step in range(chunk_steps):
        b_end = b_ends[cursors[1]]
        is_a_first = a_bounds[1:][cursors[0]] <= b_end

        # Emit the current token pair, or the group sizes if A's token starts where B's ends.
        is_boundary[step] = a_bounds[cursors[0]] == b_end
        next_cursors = cursors + np.stack([is_a_first, ~is_a_first])
        emitted[step] = np.where(is_boundary[step], next_cursors - group_start, cursors)
        group_start, cursors = (
            np.where(is_boundary[step], next_cursors, group_start),
            next_cursors,
        )

    boundary_mask = is_boundary.T.ravel()[:n_steps]
    boundaries = np.flatnonzero(boundary_mask)
    overlaps = np.flatnonzero(~boundary_mask)
    sides = [emitted[:, side].T.ravel() for side in range(2)]
    groups = (
        _merge_boundary_groups(side[boundaries], boundaries // chunk_steps, carry)
        for side, carry in zip(sides, cursors - group_start)
    )
    return Alignment(tuple(side[overlaps] for side in sides), tuple(groups))


def _merge_boundary_groups(
    sizes: np.ndarray, chunk_ids: np.ndarray, carry: np.ndarray
) -> np.ndarray:
    """Add the trailing token counts of preceding chunks to each chunk's first group."""
    first_groups = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    sizes[first_groups] += np.diff(
        lengths_to_offsets(carry)[chunk_ids[first_groups]], prepend=0
    )
    return sizes
