"""Balanced cluster centroids, and a proximity graph that tasks use to find those near a query."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from billwright.llm.arrays import sizes_to_offsets, concat_ranges
from billwright.llm.vectors import squared_distances

_GRAPH_DEGREE = 16
_BISECTION_PASSES = 6

# From fewest entry points to most. Stride 1 uses every centroid, which makes the search exact.
ENTRY_POINT_STRIDES = (_GRAPH_DEGREE, 8, 4, 2, 1)

# Approximate number of pairwise distances computed per batch.
_PAIRS_PER_BATCH = 1 << 21


def fit_balanced_centroids(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit ``k`` centroids by recursively bisecting the sample with size-constrained 2-means."""
    if k == 1:
        return sample.mean(axis=0, keepdims=True)
    split_index = len(sample) * (k // 2) // k
    direction = rng.standard_normal(sample.shape[1])
    for _ in range(_BISECTION_PASSES):
        order = np.argsort(sample @ direction, kind="stable")
        low = sample[order[:split_index]]
        high = sample[order[split_index:]]
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = ((low, k // 2), (high, k - k // 2))
    return np.concatenate([fit_balanced_centroids(*half, rng) for half in halves])


def find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each vector's ``k`` nearest ``candidates``, nearest first."""
    k = min(k, len(candidates))
    indices, distances = [], []
    for batch in np.array_split(
        vectors, len(vectors) * len(candidates) // _PAIRS_PER_BATCH + 1
    ):
        sq_distances = squared_distances(batch, candidates)
        top_indices = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        top_sq_distances = np.take_along_axis(sq_distances, top_indices, axis=1)
        order = np.lexsort((top_indices, top_sq_distances))
        indices.append(np.take_along_axis(top_indices, order, axis=1))
        distances.append(np.sqrt(np.take_along_axis(top_sq_distances, order, axis=1)))
    return np.concatenate(indices), np.concatenate(distances)


@dataclass(frozen=True)
class CentroidGraph:
    """An undirected k-nearest-neighbour graph of centroids, plus a ring that keeps it connected.

    Few edges leave a large cluster, so a search starts from ``entries`` in every cluster.
    """

    centroids: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls, centroids: np.ndarray, stride: int = ENTRY_POINT_STRIDES[0]
    ) -> CentroidGraph:
        """Build the graph. Each centroid is an entry point or has one among its ``stride`` nearest."""
        num_centroids = len(centroids)
        nearest = find_nearest(centroids, centroids, _GRAPH_DEGREE + 1)[0]
        dst = np.column_stack([nearest, np.roll(np.arange(num_centroids), 1)])
        src = np.arange(num_centroids).repeat(dst.shape[1])
        edges = np.union1d(
            src * num_centroids + dst.ravel(), dst.ravel() * num_centroids + src
        )
        is_entry = np.zeros(num_centroids, bool)
        for centroid, neighbours in enumerate(nearest[:, 1:stride]):
            is_entry[centroid] = not is_entry[neighbours].any()
        offsets = sizes_to_offsets(np.bincount(edges // num_centroids))
        return cls(centroids, edges % num_centroids, offsets, np.flatnonzero(is_entry))

    def search(self, query: np.ndarray, ratio: float, beam_width: int) -> np.ndarray:
        """Find the ``beam_width`` nearest centroids, and all within ``ratio`` times the best distance.

        The search first converges on the nearest centroid, then widens its radius by ``ratio``.
        """
        distances = np.full(len(self.centroids), np.inf)
        visited, expanded = np.zeros((2, len(distances)), bool)
        candidates = self.entries
        kth = min(beam_width, len(distances)) - 1
        for radius_factor in (1.0, ratio):
            while True:
                candidates = candidates[~visited[candidates]]
                distances[candidates] = np.linalg.norm(
                    self.centroids[candidates] - query, axis=1
                )
                visited[candidates] = True
                bound = max(
                    radius_factor * distances.min(), np.partition(distances, kth)[kth]
                )
                frontier = np.flatnonzero(visited & ~expanded & (distances <= bound))
                if not len(frontier):
                    break
                expanded[frontier] = True
                starts = self.offsets[frontier]
                edges = concat_ranges(starts, self.offsets[frontier + 1] - starts)
                candidates = np.flatnonzero(np.bincount(self.neighbours[edges]))
        return np.flatnonzero(distances <= bound)
