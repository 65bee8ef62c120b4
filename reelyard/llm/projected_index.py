"""Approximate nearest neighbour search using low-dimensional random projections.

Under Gaussian (2-stable) projections onto m dimensions, the ratio of squared projected distance to squared true
distance is chi-square distributed with m degrees of freedom. A kd-tree yields candidates in order of projected
distance, and each is verified in the original space. The search terminates once any vector closer than the current k-th
neighbour would already have been seen, at the requested confidence (Sun, Wang, Qin, Zhang and Lin, "SRS", 2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelyard.session import register_module_by_value

register_module_by_value(__name__)

_LEAF_POINTS = 128
_FIRST_STEP, _LARGEST_STEP = 32, 1_024
# Projections of identical vectors can differ by rounding error, which is far below this fraction of their norm.
_ROUNDING_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF at ``probability`` for ``dof`` degrees of freedom, by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        powers = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


@dataclass(frozen=True)
class Projection:
    """A seeded Gaussian random projection and the chi-square ``quantile`` used for early termination."""

    dimensions: int
    seed: int
    quantile: float

    @classmethod
    def with_confidence(
        cls, confidence: float, dimensions: int, seed: int = 0
    ) -> Projection:
        return cls(dimensions, seed, chi_square_quantile(confidence, dimensions))

    def directions(self, input_dim: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (input_dim, self.dimensions)
        )

    def of_lists(self, vectors: pa.ListArray) -> np.ndarray:
        """Project an Arrow list array of vectors, which may differ in length."""
        lengths = pc.list_value_length(vectors).to_numpy()
        points = np.empty((len(vectors), self.dimensions))
        for length in np.unique(lengths):
            matrix = (
                vectors.filter(lengths == length)
                .flatten()
                .to_numpy()
                .reshape(-1, length)
            )
            points[lengths == length] = matrix @ self.directions(length)
        return points

    def reach(self, points: np.ndarray, radii: np.ndarray | float) -> np.ndarray:
        """Return each point's probabilistic upper bound on the squared projected distance to vectors in its radius."""
        return (
            self.quantile
            * (radii + _ROUNDING_TOLERANCE * np.linalg.norm(points, axis=-1)) ** 2
        )


class Regions:
    """The top levels of a kd-tree: median splits of a sample that partition space into at least ``count`` regions."""

    def __init__(self, sample: np.ndarray, count: int):
        self._levels = max(count - 1, 0).bit_length()
        self._axes, self._cuts = np.zeros(1 << self._levels, np.int64), np.zeros(
            1 << self._levels
        )
        points_by_node = {1: sample}
        for node in range(1, 1 << self._levels):
            node_points = points_by_node.pop(node)
            self._axes[node], lower, upper = _split_at_median(node_points)
            self._cuts[node] = node_points[upper[0], self._axes[node]]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[lower],
                node_points[upper],
            )

    def within(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row with its home region and any others within its squared-distance bound (none if NaN)."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        offsets = np.zeros(points.shape)
        for _ in range(self._levels):
            split_offsets = points[rows, self._axes[nodes]] - self._cuts[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), self._axes[nodes]] = split_offsets
            near_nodes = 2 * nodes + (split_offsets >= 0)
            visit_far = _squared_lengths(far_offsets) <= bounds[rows]
            rows = np.append(rows, rows[visit_far])
            nodes = np.append(near_nodes, near_nodes[visit_far] ^ 1)
            offsets = np.concatenate([offsets, far_offsets[visit_far]])
        order = np.argsort(rows, kind="stable")
        return rows[order], nodes[order] - (1 << self._levels)


def _split_at_median(points: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the axis with the widest range and the row indices of the lower and upper halves along it."""
    axis = np.argmax(np.ptp(points, axis=0))
    mid = len(points) // 2
    order = np.argpartition(points[:, axis], mid)
    return axis, order[:mid], order[mid:]


class KdTree:
    """A balanced kd-tree built by median splits. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, points: np.ndarray):
        self._first_leaf = 1 << (math.ceil(len(points) / _LEAF_POINTS) - 1).bit_length()
        self._lows, self._highs = np.zeros((2, 2 * self._first_leaf, points.shape[1]))
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, 2 * self._first_leaf):
            node_points = points[rows_by_node[node]]
            self._lows[node], self._highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                rows, (_, lower, upper) = rows_by_node.pop(node), _split_at_median(
                    node_points
                )
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[lower],
                    rows[upper],
                )
        self._leaves = {
            node: (rows, points[rows]) for node, rows in rows_by_node.items()
        }

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield all points by ascending distance, in batches of (rows, squared distances, lower bound on the rest).

        Each batch visits twice as many leaves as the last and emits points no farther than any unvisited bounding box.
        """
        heap, max_leaves = [(0.0, 1)], 1
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while heap:
            leaves = []
            while heap and len(leaves) < max_leaves:
                _, node = heappop(heap)
                if node >= self._first_leaf:
                    leaves.append(self._leaves[node])
                    continue
                children = slice(2 * node, 2 * node + 2)
                offsets = (
                    np.minimum(
                        np.maximum(point, self._lows[children]), self._highs[children]
                    )
                    - point
                )
                for child, distance in enumerate(
                    _squared_lengths(offsets).tolist(), 2 * node
                ):
                    heappush(heap, (distance, child))
            new_rows, new_points = map(np.concatenate, zip(*leaves))
            rows = np.append(rows, new_rows)
            distances = np.append(distances, _squared_lengths(new_points - point))
            lower_bound = heap[0][0] if heap else math.inf
            ready = distances <= lower_bound
            order = np.argsort(distances[ready])
            yield rows[ready][order], distances[ready][order], lower_bound
            rows = rows[~ready]
            distances = distances[~ready]
            max_leaves = 2 * max_leaves


class ProjectedIndex:
    """An index of vectors and their ids, backed by a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._directions = projection.directions(vectors.shape[1])
        self._tree = KdTree(vectors @ self._directions)

    def search(
        self, query_id: int, query: np.ndarray, k: int, radius: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return (ids, distances, candidates verified) for the top ``k`` within ``radius``, excluding ``query_id``."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        num_verified = 0
        point = query @ self._directions
        batch_size = _FIRST_STEP
        search_bound = self._projection.reach(point, radius)
        for rows, proj_dists, lower_bound in self._tree.nearest_first(point):
            while count := np.searchsorted(
                proj_dists[:batch_size], search_bound, "right"
            ):
                candidates = rows[:count][self._ids[rows[:count]] != query_id]
                true_dists = np.sqrt(
                    _squared_lengths(self._vectors[candidates] - query)
                )
                if (hits := true_dists <= radius).any():
                    ids = np.append(ids, self._ids[candidates[hits]])
                    distances = np.append(distances, true_dists[hits])
                    top_k = np.lexsort((ids, distances))[:k]
                    ids, distances = ids[top_k], distances[top_k]
                    radius = distances[-1] if len(ids) == k else radius
                    search_bound = self._projection.reach(point, radius)
                num_verified += len(candidates)
                rows = rows[count:]
                proj_dists = proj_dists[count:]
                batch_size = min(2 * batch_size, _LARGEST_STEP)
            if lower_bound > search_bound:
                break
        return ids, distances, num_verified
