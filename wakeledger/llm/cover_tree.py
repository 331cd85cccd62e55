"""A cover tree over one block of integer points, for assigning subtrees to their nearest centre.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (ICML 2006), and Lang and Schubert,
"Accelerating k-Means Clustering with Cover Trees" (SISAP 2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wakeledger.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from wakeledger.operators.in_task import runs_in_task

LEAF_SIZE = 32
# A child's radius is at most its parent's divided by this factor. A factor of 2 gives thousands of
# children per node in a dozen dimensions.
SHRINK_FACTOR = 1.3

# Integer addition and multiplication are exact in double precision below this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52


@runs_in_task
class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays, with node 0 as the root.

    Node i covers ``sizes[i]`` points starting at ``starts[i]``, all within ``radii[i]`` of the
    first. Its children are nodes ``children[i]`` up to, but excluding, ``children[i + 1]``.
    ``order`` holds the input index of each of the ``points``.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int = LEAF_SIZE) -> CoverTree:
        """Build the tree level by level from at least one point. Duplicate points share a leaf."""
        coordinates = points.astype(float)
        order = np.arange(len(points))
        starts = np.array([0])
        sizes = np.array([len(points)])
        radii = _l2_norms(coordinates - coordinates[0]).max(keepdims=True)
        levels = []
        while len(starts):
            to_split = np.flatnonzero((sizes > leaf_size) & (radii > 0))
            indices = concat_ranges(starts[to_split], sizes[to_split])
            parents = np.repeat(to_split, sizes[to_split])
            centre_ids, distances = _assign_centres(
                coordinates[order[indices]], parents, radii[parents] / SHRINK_FACTOR
            )
            sort_order = np.argsort(centre_ids, kind="stable")
            order[indices] = order[indices][sort_order]
            run_starts = np.flatnonzero(run_start_mask(centre_ids[sort_order]))
            levels.append(
                (
                    starts,
                    sizes,
                    radii,
                    np.bincount(parents[run_starts], None, len(starts)),
                )
            )
            starts = indices[run_starts]
            sizes = np.diff(run_starts, append=len(indices))
            radii = np.maximum.reduceat(distances[sort_order], run_starts)
        starts, sizes, radii, child_counts = map(np.concatenate, zip(*levels))
        return cls(
            points[order],
            order,
            starts,
            sizes,
            radii,
            1 + lengths_to_offsets(child_counts),
        )

    def assign(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, size and centre index of runs of points with the same nearest centre.

        Ties go to the lowest index. By the triangle inequality, a centre can be pruned for a whole
        node if it is more than two radii farther from the node's first point than another centre.
        A node with one remaining candidate becomes a run. Other nodes pass their candidates to
        their children, and individual points are compared only in leaves, using exact arithmetic.
        """
        max_abs = max(
            np.abs(array.astype(float)).max(initial=0)
            for array in (self.points, centres)
        )
        diagonal = 2 * max_abs * np.sqrt(centres.shape[1])
        dtype = float if diagonal**2 < _EXACT_DOUBLE_LIMIT else object
        tolerance = 1e-6 * diagonal
        float_centres = centres.astype(float)
        exact_centres = centres.astype(dtype)
        runs = []
        stack = [(np.array([0]), np.arange(len(centres)))]
        while stack:
            nodes, candidates = stack.pop()
            starts = self.starts[nodes]
            sizes = self.sizes[nodes]
            distances = np.sqrt(
                _squared_distances(
                    self.points[starts].astype(float), float_centres[candidates]
                ).clip(0)
            )
            is_candidate = (
                distances
                <= (distances.min(axis=1) + 2 * self.radii[nodes] + tolerance)[:, None]
            )
            is_resolved = is_candidate.sum(axis=1) == 1
            runs.append(
                (
                    starts[is_resolved],
                    sizes[is_resolved],
                    candidates[distances[is_resolved].argmin(axis=1)],
                )
            )

            is_leaf = self.children[nodes] == self.children[nodes + 1]
            for i in np.flatnonzero(~is_resolved & ~is_leaf):
                child_nodes = np.arange(*self.children[nodes[i] : nodes[i] + 2])
                stack.append((child_nodes, candidates[is_candidate[i]]))
            if (unresolved_leaves := ~is_resolved & is_leaf).any():
                indices = concat_ranges(
                    starts[unresolved_leaves], sizes[unresolved_leaves]
                )
                remaining = candidates[is_candidate[unresolved_leaves].any(axis=0)]
                sq_distances = _squared_distances(
                    self.points[indices].astype(dtype), exact_centres[remaining]
                )
                runs.append(
                    (
                        indices,
                        np.ones_like(indices),
                        remaining[sq_distances.argmin(axis=1)],
                    )
                )
        return tuple(map(np.concatenate, zip(*runs)))

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, in input order."""
        starts, sizes, centre_ids = self.assign(centres)
        nearest = np.empty(len(self.points), np.int32)
        nearest[self.order[concat_ranges(starts, sizes)]] = np.repeat(centre_ids, sizes)
        return nearest

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return, for each centre, the componentwise sum of its points followed by their count.

        A subtree's points are contiguous, so their sum is the difference of two prefix sums.
        """
        starts, sizes, centre_ids = self.assign(centres)
        dtype = (
            np.int64 if np.abs(self.points.astype(float)).sum() < 2.0**62 else object
        )
        augmented = np.pad(self.points, [(0, 0), (0, 1)], constant_values=1)
        prefix_sums = np.pad(augmented, [(1, 0), (0, 0)]).astype(dtype).cumsum(axis=0)
        totals = np.zeros((len(centres), augmented.shape[1]), dtype)
        np.add.at(totals, centre_ids, prefix_sums[starts + sizes] - prefix_sums[starts])
        return totals


def _assign_centres(
    points: np.ndarray, parents: np.ndarray, max_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's child centre and its distance to it, for all nodes of a level at once.

    Greedily makes a node's first uncovered point the centre of all uncovered points within the
    maximum radius, until none remain. The centres therefore cover the node, are more than that
    radius apart, and include the node's first point.
    """
    centre_ids = np.empty(len(points), np.int64)
    distances = np.empty(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        is_centre = run_start_mask(parents[uncovered])
        assigned = uncovered[is_centre][is_centre.cumsum() - 1]
        centre_ids[uncovered], distances[uncovered] = assigned, _l2_norms(
            points[uncovered] - points[assigned]
        )
        uncovered = uncovered[distances[uncovered] > max_radii[uncovered]]
    return centre_ids, distances


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    point_sq_norms = (points * points).sum(axis=1)
    centre_sq_norms = (centres * centres).sum(axis=1)
    return point_sq_norms[:, None] - 2 * (points @ centres.T) + centre_sq_norms
