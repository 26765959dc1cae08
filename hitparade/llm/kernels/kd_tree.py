"""A KD-tree for exact, batched maximum inner product search over integer vectors.

The distance from a vector to a query is their negated inner product, so the best possible score in
a bounding box is at one of its corners. That bound is loose in high dimensions, so each node is
also bounded by its maximum norm: an inner product never exceeds the product of the two norms
(Cauchy-Schwarz). Ties are broken by id, so a node that can at best tie with a query's k-th result
is pruned unless it contains a smaller id.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_ROWS = 512

WORST_SCORE = np.iinfo(np.int64).min
WORST_ID = np.iinfo(np.int64).max

# Smaller query batches are not split, even if their queries prefer different child nodes.
_MIN_QUERY_BATCH = 256

# Well above the relative floating-point error of a product of two norms.
_ROUNDING_TOLERANCE = 1e-9


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly, clamping results to the int64 range."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    max_product = np.abs(left_float).max(initial=0) * np.abs(right_float).max(initial=0)
    if max_product * left.shape[1] < 2**52:
        return (left_float @ right_float.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, WORST_SCORE, -WORST_SCORE - 1).astype(np.int64)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def tree_order(
    vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> np.ndarray:
    """Build an implicit KD-tree: a row permutation where each half of a node's rows is a child.

    Each node is split at the median of its widest dimension, with the norm as an extra dimension.
    """
    points = np.column_stack([vectors, _norms(vectors)])

    def order_subtree(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= leaf_rows:
            return rows
        split_dim = np.argmax(np.ptp(points[rows], axis=0))
        halves = np.array_split(
            rows[np.lexsort((ids[rows], points[rows, split_dim]))], 2
        )
        return np.concatenate([order_subtree(half) for half in halves])

    return order_subtree(np.arange(len(ids)))


@dataclass(frozen=True)
class Box:
    """A tree node: its vectors, tight bounding box, maximum norm and two children unless a leaf."""

    vectors: np.ndarray
    ids: np.ndarray
    corners: np.ndarray
    norm: float
    halves: tuple["Box", ...]

    @staticmethod
    def around(
        vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "Box":
        """Build the nodes for rows already sorted by ``tree_order`` and return the root."""
        halves = zip(np.array_split(vectors, 2), np.array_split(ids, 2))
        children = tuple(
            Box.around(*half, leaf_rows) for half in halves if len(ids) > leaf_rows
        )
        norm = (
            max(child.norm for child in children) if children else _norms(vectors).max()
        )
        return Box(
            vectors,
            ids,
            np.append(vectors.max(axis=0), vectors.min(axis=0)),
            norm,
            children,
        )


class TopKSearch:
    """Track each query's top ``k`` results across traversed trees, excluding its own id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> None:
        self._whole_queries = queries
        self._own_ids = query_ids
        self._k = k
        self._scores = np.full((len(queries), k), WORST_SCORE)
        self._ids = np.full((len(queries), k), WORST_ID)
        self.n_scored = 0

    def traverse(self, root: Box) -> None:
        """Traverse the tree best-first, batching queries that prefer the same child."""
        n_dims = root.vectors.shape[1]
        queries = np.pad(self._whole_queries[:, :n_dims], [(0, 0), (0, n_dims)])[
            :, :n_dims
        ]
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        norms = _norms(queries)
        heap, counter = [], count()

        def enqueue(nodes: tuple[Box, ...], batch: np.ndarray) -> None:
            corner_bounds = exact_products(
                signed[batch], np.array([node.corners for node in nodes])
            )
            norm_bounds = np.outer(norms[batch], [node.norm for node in nodes]) * (
                1 + _ROUNDING_TOLERANCE
            )
            is_tighter = norm_bounds < np.minimum(corner_bounds, 2**62)
            bounds = np.where(
                is_tighter, (norm_bounds * is_tighter).astype(np.int64), corner_bounds
            )
            prefers_last = (bounds[:, -1] > bounds[:, 0]) & (
                len(batch) >= _MIN_QUERY_BATCH
            )
            for mask in filter(np.any, (~prefers_last, prefers_last)):
                for node, bound in zip(nodes, bounds[mask].T):
                    heapq.heappush(
                        heap, (-bound.mean(), next(counter), node, batch[mask], bound)
                    )

        enqueue((root,), np.arange(len(queries)))
        while heap:
            _, _, node, batch, bounds = heapq.heappop(heap)
            batch = batch[self._beats_kth(batch, bounds[:, None], node.ids.min())[:, 0]]
            if len(batch) and node.halves:
                enqueue(node.halves, batch)
            elif len(batch):
                self._admit(exact_products(queries[batch], node.vectors), node, batch)

    def _beats_kth(
        self, batch: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self._scores[batch, -1:]
        kth_id = self._ids[batch, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def _admit(self, scores: np.ndarray, leaf: Box, batch: np.ndarray) -> None:
        self.n_scored += scores.size
        is_better = self._beats_kth(batch, scores, leaf.ids)
        if np.count_nonzero(is_better) > 2 * self._k * len(batch):
            is_better &= (
                scores
                >= np.partition(scores, -self._k - 1, axis=1)[:, -self._k - 1, None]
            )
        rows, columns = np.divmod(np.flatnonzero(is_better), len(leaf.ids))
        not_self = leaf.ids[columns] != self._own_ids[batch[rows]]
        rows, columns = rows[not_self], columns[not_self]

        updated = np.unique(batch[rows])
        query_rows = np.concatenate([batch[rows], np.repeat(updated, self._k)])
        scores = np.concatenate([scores[rows, columns], self._scores[updated].ravel()])
        ids = np.concatenate([leaf.ids[columns], self._ids[updated].ravel()])
        order = np.lexsort((ids, ~scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated)[:, None] + np.arange(self._k)
        ]
        self._scores[updated], self._ids[updated] = scores[top_k], ids[top_k]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, matched id and score of every result as parallel arrays."""
        rows, ranks = np.nonzero(
            (self._scores != WORST_SCORE) | (self._ids != WORST_ID)
        )
        return self._own_ids[rows], self._ids[rows, ranks], self._scores[rows, ranks]
