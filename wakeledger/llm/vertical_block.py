"""Branch-and-bound search for the highest inner products in one block of integer vectors.

See de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (SIGMOD 2002).
"""

import numpy as np

from wakeledger.operators.in_task import runs_in_task

SCORE_LIMITS = np.iinfo(np.int64)

# Integer addition and multiplication in double precision are exact below this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52
# Approximate per-pair cost of gathering components, relative to a dense matrix product.
_GATHER_COST = 16


@runs_in_task
class VerticalBlock:
    """Vectors in a dimension-major layout, with their suffix norms at each group boundary.

    ``columns`` has one row per dimension. Dimensions are processed in groups of ``step``.
    """

    def __init__(self, columns: np.ndarray, step: int):
        self._columns = columns
        self._doubles = columns.astype(float)
        self._starts = [*range(0, len(columns), step), len(columns)]
        self._remaining = self._remaining_lengths(self._doubles)

    def contenders(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, vector indices and scores of pairs that meet the query's threshold.

        The result includes at least each query's top ``k`` such pairs and all ties. Scores are
        clamped to the int64 range, and a threshold equal to the int64 minimum accepts every pair.

        By Cauchy-Schwarz, the remaining dimensions can add at most the product of the suffix norms.
        This bound first prunes whole queries, then individual pairs after each group of
        dimensions. Once few pairs are left, they are compacted and only their components are read.
        """
        width = len(self._columns)
        queries = np.pad(
            queries[:, :width], [(0, 0), (0, max(0, width - queries.shape[1]))]
        )
        query_suffix_norms = self._remaining_lengths(queries.T.astype(float))
        upper_bounds = query_suffix_norms[0] * self._remaining[0].max()
        dtype = float if upper_bounds.max() < _EXACT_DOUBLE_LIMIT else object
        columns = self._doubles if dtype is float else self._columns.astype(object)
        thresholds = np.where(
            thresholds == SCORE_LIMITS.min, -np.inf, thresholds.astype(dtype)
        )
        queries = queries.astype(dtype)

        # Until compaction, these two index arrays broadcast to a matrix of all pairs.
        query_idx = np.flatnonzero(upper_bounds >= thresholds)[:, None]
        vector_idx = np.arange(columns.shape[1])
        scores = np.zeros((len(query_idx), len(vector_idx)), dtype)
        for groups_done, group in enumerate(
            map(slice, self._starts, self._starts[1:]), 1
        ):
            if scores.ndim == 2:
                scores += queries[query_idx[:, 0], group] @ columns[group]
            else:
                scores += (
                    queries[query_idx, group] * columns[group, vector_idx].T
                ).sum(axis=1)
            remaining_bounds = (
                query_suffix_norms[groups_done][query_idx]
                * self._remaining[groups_done][vector_idx]
            )
            keep_mask = thresholds[query_idx] - scores <= remaining_bounds
            if (
                scores.ndim == 1
                or _GATHER_COST * np.count_nonzero(keep_mask) < keep_mask.size
            ):
                query_idx, vector_idx, scores = _apply_mask(
                    keep_mask, query_idx, vector_idx, scores
                )
        if scores.ndim == 2:
            kth_idx = -min(k, len(vector_idx))
            kth_scores = np.partition(scores, kth_idx, axis=1)[:, [kth_idx]]
            keep_mask = (scores >= kth_scores) & (scores >= thresholds[query_idx])
            query_idx, vector_idx, scores = _apply_mask(
                keep_mask, query_idx, vector_idx, scores
            )
        return (
            query_idx,
            vector_idx,
            scores.clip(SCORE_LIMITS.min, SCORE_LIMITS.max).astype(np.int64),
        )

    def _remaining_lengths(self, columns: np.ndarray) -> np.ndarray:
        """Return suffix norms per group, inflated so rounding error cannot prune a true match."""
        squares = np.pad(columns**2, [(0, 1), (0, 0)])
        return np.sqrt(squares[::-1].cumsum(axis=0)[::-1][self._starts]) * (1 + 1e-9)


def _apply_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [np.broadcast_to(array, mask.shape)[mask] for array in arrays]
