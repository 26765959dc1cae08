"""Batched byte-pair encoding (BPE) using speculation and verification.

A token sequence is a word's encoding if and only if each token encodes to itself and each adjacent
pair, in isolation, encodes to that pair (Berglund and van der Merwe, "Formalizing BPE
tokenization", NCMA 2023). A cheap proposal can thus be verified, and only failures need merging.
"""

import heapq
from itertools import count

import numpy as np
import pandas as pd

from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets

# Vectorised merging is quadratic in word length, so words longer than this use a heap.
_MAX_LOCKSTEP = 64


class Merges:
    """A BPE merge table: rank ``r`` merges ``lefts[r]`` and ``rights[r]`` into ``results[r]``.

    Words are non-empty rows of base symbols, i.e. tokens that no merge produces.
    """

    def __init__(
        self, n_tokens: int, lefts: np.ndarray, rights: np.ndarray, results: np.ndarray
    ) -> None:
        self._n_tokens = n_tokens
        self._never = len(results)
        self._lefts = lefts
        self._rights = rights
        self._results = results
        self._pairs = pd.Index(lefts * n_tokens + rights)
        ranks = np.arange(len(results))
        self._made_by = np.full(n_tokens, -1)
        self._made_by[results] = ranks
        max_input_ranks = np.maximum(self._made_by[lefts], self._made_by[rights])
        if (self._made_by[results] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, after both of its parts"
            )

        expansions = [[token] for token in range(n_tokens)]
        for left, right, result in zip(
            lefts.tolist(), rights.tolist(), results.tolist()
        ):
            expansions[result] = expansions[left] + expansions[right]
        self._lengths = np.array([len(expansion) for expansion in expansions])
        self._build_trie(
            Ragged(np.concatenate(expansions), lengths_to_offsets(self._lengths))
        )

    def _build_trie(self, expansions: Ragged) -> None:
        """Build a trie of tokens that encode to themselves. Edge ``e`` leads to node ``e + 1``."""
        merged = self.merge(expansions)
        tokens = np.flatnonzero(
            merged.values[merged.starts] == np.arange(len(expansions))
        )
        nodes = np.zeros(len(tokens), np.int64)
        edges = np.zeros(0, np.int64)
        self._token_at = np.full(len(expansions.values) + 1, -1, np.int32)
        for depth in range(expansions.lengths.max()):
            symbols = expansions.values[expansions.starts[tokens] + depth]
            codes, new_edges = pd.factorize(nodes * self._n_tokens + symbols)
            nodes = codes + len(edges) + 1
            edges = np.concatenate([edges, new_edges])
            is_terminal = expansions.lengths[tokens] == depth + 1
            self._token_at[nodes[is_terminal]] = tokens[is_terminal]
            tokens = tokens[~is_terminal]
            nodes = nodes[~is_terminal]
        self._edges, self._token_at = pd.Index(edges), self._token_at[: len(edges) + 1]

    def _ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(lefts * self._n_tokens + rights)
        ranks[ranks < 0] = self._never
        return ranks

    def encode(self, words: Ragged) -> Ragged:
        """Encode each word as BPE tokens."""
        proposal = self.propose(words)
        right_idx = np.flatnonzero(proposal.places() > 0)
        is_valid = self.compatible(
            proposal.values[right_idx - 1], proposal.values[right_idx]
        )
        invalid_rows = np.flatnonzero(
            np.bincount(proposal.rows()[right_idx[~is_valid]])
        )
        return proposal.replaced(invalid_rows, self.merge(words.take(invalid_rows)))

    def propose(self, words: Ragged) -> Ragged:
        """Tokenize each word by greedy longest match, from left to right."""
        longest = words.values.copy()
        word_ends = words.each(words.ends)
        starts = np.arange(len(longest))
        nodes = np.zeros_like(starts)
        for depth in count():
            if not len(starts):
                break
            edges = nodes * self._n_tokens + words.values[starts + depth]
            nodes = self._edges.get_indexer(edges) + 1
            matched = np.flatnonzero(self._token_at[nodes] >= 0)
            longest[starts[matched]] = self._token_at[nodes[matched]]
            active = np.flatnonzero(
                (nodes > 0) & (starts + depth + 1 < word_ends[starts])
            )
            starts, nodes = starts[active], nodes[active]

        is_token_start = np.zeros(len(longest), bool)
        starts = words.starts
        while len(starts):
            is_token_start[starts] = True
            next_starts = starts + self._lengths[longest[starts]]
            starts = next_starts[next_starts < word_ends[starts]]
        return words.with_values(longest).where(is_token_start)

    def compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Check whether each token pair's symbols encode back to the same pair.

        Merges are undone in reverse rank order. A pair conflicts if, at any stage, the subtokens
        at its boundary would have been merged earlier. Rank ties go to the leftmost merge.
        """
        is_valid = np.ones(len(lefts), bool)
        pairs = np.arange(len(lefts))
        rank_limits = np.full(len(lefts), self._never)
        while len(pairs):
            has_conflict = self._ranks(lefts, rights) < rank_limits
            is_valid[pairs[has_conflict]] = False
            max_ranks = np.maximum(self._made_by[lefts], self._made_by[rights])
            active = np.flatnonzero(~has_conflict & (max_ranks >= 0))
            pairs = pairs[active]
            lefts = lefts[active]
            rights = rights[active]
            max_ranks = max_ranks[active]
            split_right = self._made_by[rights] == max_ranks
            lefts = np.where(split_right, lefts, self._rights[max_ranks])
            rights = np.where(split_right, self._lefts[max_ranks], rights)
            rank_limits = max_ranks + split_right
        return is_valid

    def merge(self, words: Ragged) -> Ragged:
        """Repeatedly apply each word's lowest-ranked, leftmost merge until none applies."""
        tokens = words.values.copy()
        keep_mask = np.ones(len(words.values), bool)
        positions = words.with_values(np.arange(len(tokens)))
        for row in np.flatnonzero(words.lengths > _MAX_LOCKSTEP):
            span = slice(words.starts[row], words.ends[row])
            self._merge_long(tokens[span], keep_mask[span])

        active = positions.take(np.flatnonzero(words.lengths <= _MAX_LOCKSTEP))
        while len(active):
            current = tokens[active.values]
            ranks = self._ranks(current, np.roll(current, -1))
            ranks[active.ends - 1] = self._never
            min_keys = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), active.starts
            )
            mergeable_rows = np.flatnonzero(min_keys >> 32 < self._never)
            pos = min_keys[mergeable_rows] & 0xFFFFFFFF
            tokens[active.values[pos]], keep_mask[active.values[pos + 1]] = (
                self._results[ranks[pos]],
                False,
            )
            active = active.take(mergeable_rows)
            active = Ragged(
                active.values[keep_mask[active.values]],
                lengths_to_offsets(active.lengths - 1),
            )
        return words.with_values(tokens).where(keep_mask)

    def _merge_long(self, tokens: np.ndarray, keep_mask: np.ndarray) -> None:
        """Merge one word in place using a linked list and a heap of candidate merges."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or next_pos[pos] == end:
                return self._never
            pair = tokens[pos] * self._n_tokens + tokens[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else self._never

        heap = sorted(zip(self._ranks(tokens[:-1], tokens[1:]).tolist(), range(end)))
        while heap and heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if keep_mask[pos] and get_pair_rank(pos) == rank:
                tokens[pos], keep_mask[next_pos[pos]] = self._results[rank], False
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
