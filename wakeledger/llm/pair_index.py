"""Apply ranked BPE merges to a batch of words, using an inverted index of pair positions."""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np

from wakeledger.llm.arrays import lengths_to_offsets, run_start_mask
from wakeledger.operators.in_task import runs_in_task

_NONE = -1
_INDEX_CHUNK_SIZE = 2**18


@dataclass(frozen=True)
class MergeRules:
    """BPE ``rules`` as (left, right, result) rows in rank order, with ``pairs`` for rank lookup."""

    rules: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> Self:
        """Index merges given in training order; none may use a token produced by a later merge."""
        rank_by_token = {result: rank for rank, (_, _, result) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if (
                max(rank_by_token.get(left, _NONE), rank_by_token.get(right, _NONE))
                >= rank
            ):
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        table = np.array(rules, np.int64).reshape(-1, 3)
        pairs = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(pairs)
        return cls(
            table,
            np.append(pairs[order], np.iinfo(np.int64).max),
            np.append(order, _NONE),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.pair_ranks[indices], _NONE)


@runs_in_task
def apply_merges(
    merges: MergeRules, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to concatenated non-empty words and return the tokens and per-word offsets."""
    offsets = lengths_to_offsets(lengths)
    index = _PairIndex(merges, symbols, offsets)
    while index.active:
        index.merge_lowest_rank()
    is_token = index.symbols[:-1] != _NONE
    return index.symbols[:-1][is_token], lengths_to_offsets(is_token)[offsets]


class _PairIndex:
    """Words stored as linked lists of symbols, with the pair positions for each active rank.

    The arrays end in a sentinel with no symbol, which the -1 links at word boundaries point to.
    Positions invalidated by a merge stay in the index and are skipped when their rank is popped.
    """

    def __init__(self, merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray):
        self.merges = merges
        self.symbols = np.append(symbols, np.int32(_NONE))
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.next = positions + 1
        self.previous = positions - 1
        self.next[offsets - 1] = self.previous[offsets] = _NONE
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(positions), _INDEX_CHUNK_SIZE):
            self._list_pairs_at(positions[start : start + _INDEX_CHUNK_SIZE])

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active)
        left, right, result = self.merges.rules[rank].tolist()
        pos = np.concatenate(self.occurrences.pop(rank))
        pos = pos[(self.symbols[pos] == left) & (self.symbols[self.next[pos]] == right)]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(np.unique(pos))
        right_pos = self.next[pos]
        next_pos = self.next[right_pos]
        self.symbols[pos], self.symbols[right_pos] = result, _NONE
        self.next[pos], self.previous[next_pos] = next_pos, pos
        self._list_pairs_at(np.concatenate([self.previous[pos], pos]))

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(pos))
        overlaps = np.append(False, self.next[pos[:-1]] == pos[1:])
        return pos[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _list_pairs_at(self, pos: np.ndarray) -> None:
        ranks = self.merges.ranks(self.symbols[pos], self.symbols[self.next[pos]])
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        pos, ranks = pos[order], ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(pos)]
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active, rank)
            self.occurrences[rank].append(pos[start:stop])
