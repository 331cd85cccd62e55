"""Exact maximum inner-product search over sparse vectors of non-negative integers.

See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (KDD 2012).
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

from wakeledger.llm.arrays import lengths_to_offsets, concat_ranges
from wakeledger.operators.in_task import runs_in_task

LEAF_SIZE = 16

# Bounds are doubles, so widen them by a relative tolerance well above their rounding error.
_MARGIN = 1e-6


@runs_in_task
class SparseRows(NamedTuple):
    """A CSR matrix. Row i starts at ``offsets[i]``, is non-empty and has no duplicate columns."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. ``terms`` must be aligned with ``values``."""
        return np.add.reduceat(terms, self.offsets[:-1])


class BallNode:
    """A ball tree node with its vectors' centroid and their maximum distance from it in two norms.

    The centroid is stored only for ``support``, the sorted columns used by any of the vectors. A
    leaf also stores its vectors in ``matrix``, which has one row per support column.
    """

    def __init__(
        self, ids: np.ndarray, rows: SparseRows, column_ids: np.ndarray, leaf_size: int
    ):
        """Build the subtree for ``rows``, whose columns are indices into ``column_ids``."""
        used_mask = np.bincount(rows.columns, minlength=len(column_ids)) > 0
        rows = rows._replace(columns=(used_mask.cumsum() - 1)[rows.columns])
        values = rows.values.astype(float)
        self.support = column_ids[used_mask]
        self.centroid = np.bincount(rows.columns, values) / len(ids)
        centroid_values = self.centroid[rows.columns]
        centroid_sq_norm = self.centroid @ self.centroid
        sq_distances = (
            rows.row_sums(values * (values - 2 * centroid_values)) + centroid_sq_norm
        )
        self.radius = np.sqrt(sq_distances.max(initial=0) + _MARGIN * centroid_sq_norm)
        self.greatest_excess = (values - centroid_values).max(initial=0)
        self.children: list[BallNode] = []
        if len(ids) > leaf_size:
            halves = np.array_split(
                np.argsort(self._heights(rows, sq_distances.argmax())), 2
            )
            self.children = [
                BallNode(ids[idx], rows.take(idx), self.support, leaf_size)
                for idx in halves
            ]
        else:
            self.ids, self.matrix = ids, np.zeros(
                (len(self.support), len(ids)), rows.values.dtype
            )
            vector_idx = np.repeat(np.arange(len(ids)), np.diff(rows.offsets))
            self.matrix[rows.columns, vector_idx] = rows.values

    @classmethod
    def around(
        cls, ids: np.ndarray, rows: SparseRows, leaf_size: int = LEAF_SIZE
    ) -> BallNode:
        """Build a balanced tree from one or more vectors."""
        return cls(ids, rows, np.arange(rows.columns.max() + 1), leaf_size)

    def bounds(self, queries: SparseRows) -> np.ndarray:
        """Return each query's upper bound on the score of any vector in this subtree.

        A vector's score is the centroid's score plus the inner product of the query and the
        vector's residual from the centroid. By Hölder's inequality, that term is at most the
        query's L2 norm times the radius, and at most its L1 norm times the largest residual
        component. Residuals are zero outside the support, so other query columns are ignored.
        """
        indices, weights = self._located(queries)
        weights = weights.astype(float)
        l2_bound = np.sqrt(queries.row_sums(weights * weights)) * self.radius
        l1_bound = queries.row_sums(weights) * self.greatest_excess
        centroid_scores = queries.row_sums(weights * self.centroid[indices])
        return (centroid_scores + np.minimum(l2_bound, l1_bound)) * (1 + _MARGIN)

    def scores(self, queries: SparseRows) -> np.ndarray:
        """Compute the exact inner product of each query with each vector in this leaf."""
        indices, weights = self._located(queries)
        return queries.row_sums(self.matrix[indices] * weights[:, None])

    def _located(self, queries: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.support[:-1], queries.columns)
        return indices, queries.values * (self.support[indices] == queries.columns)

    def _heights(self, rows: SparseRows, farthest_idx: int) -> np.ndarray:
        """Project the vectors onto the direction from the centroid to the farthest vector."""
        row_slice = slice(*rows.offsets[farthest_idx : farthest_idx + 2])
        direction = -self.centroid
        direction[rows.columns[row_slice]] += rows.values[row_slice]
        return rows.row_sums(rows.values * direction[rows.columns])


class TopKResults:
    """The top ``k`` ``ids`` and ``scores`` per query across all trees searched so far.

    Ties are broken by ID. Slots not filled by a positive score have a score of 0.
    ``scored`` counts the query-vector pairs that could not be pruned.
    """

    def __init__(self, queries: SparseRows, k: int):
        self._queries = queries
        self.ids, self.scores = np.zeros((2, len(queries.offsets) - 1, k), np.int64)
        self.scored = 0

    def search(self, root: BallNode) -> None:
        """Search best-first by upper bound, pruning queries whose top k a node cannot improve."""
        all_query_idx = np.arange(len(self.ids))
        tiebreaker = count()
        heap = [
            (0.0, next(tiebreaker), root, all_query_idx, root.bounds(self._queries))
        ]
        while heap:
            *_, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[bounds >= np.maximum(self.scores[query_idx, -1], 1)]
            if not len(query_idx):
                continue
            queries = self._queries.take(query_idx)
            for child in node.children:
                bounds = child.bounds(queries)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, query_idx, bounds)
                )
            if not node.children:
                self._admit(query_idx, node.ids, node.scores(queries))

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.scored += scores.size
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = np.hstack([self.scores[query_idx], scores[can_improve]])
        ids = np.hstack([self.ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        top_k_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
