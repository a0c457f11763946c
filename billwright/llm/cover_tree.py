"""Cover trees for cosine similarity, with a dual-tree traversal that finds all similar pairs.

Uses the chord distance between unit vectors, ``sqrt(2 - 2 * cosine)``, which is a metric.
"""

from __future__ import annotations

import numpy as np

from billwright.llm.arrays import sizes_to_offsets, concat_ranges

# Distances between nearly parallel vectors have errors of about 1e-8. Bounds allow a wide margin.
DISTANCE_TOLERANCE = 1e-6

# A node with at most this many points has them as direct children, with no further levels.
_LEAF_SIZE = 12

# Below this many points, a bound check costs more than direct comparison, so no node is created.
_MIN_COVERED_POINTS = 4

# Number of left-tree nodes compared with the right tree per batch.
_ROWS_PER_BATCH = 256


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise cosine similarity between the rows of two matrices."""
    norms = (np.sqrt(np.einsum("ij,ij->i", matrix, matrix)) for matrix in (left, right))
    return left @ right.T / np.outer(*norms)


class CoverTree:
    """Nested epsilon-nets whose radius halves at each level; levels with no split are skipped.

    ``points`` holds the input rows permuted by ``order``, so that node ``n`` covers ``sizes[n]``
    points starting at ``starts[n]``. The first is its centre, and all lie within ``radii[n]``
    of it. Node 0 is the root, and a leaf is its own only child. ``directions`` holds the
    centres as single-precision unit vectors, used only to prune distant nodes.
    """

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        nodes = [(0, len(vectors))]
        radii = []
        children = []
        for node_id, (start, size) in enumerate(nodes):
            if size == 1:
                radii.append(0.0)
                children.append((node_id, 1))
                continue
            members = self.order[start : start + size]
            radius, assignments = _build_net(vectors[members])
            members[:] = members[np.argsort(assignments, kind="stable")]
            child_sizes = np.unique(assignments, return_counts=True)[1]
            radii.append(radius)
            children.append((len(nodes), len(child_sizes)))
            nodes += zip(
                (start + sizes_to_offsets(child_sizes)).tolist(), child_sizes.tolist()
            )
        self.points = vectors[self.order]
        self.radii = np.array(radii)
        self.starts, self.sizes = np.array(nodes).T
        centres = self.points[self.starts]
        self.directions = (
            centres / np.linalg.norm(centres, axis=1, keepdims=True)
        ).astype("f4")
        self._first_child, self._child_count = np.array(children).T

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of the given nodes and each node's child count."""
        return (
            concat_ranges(self._first_child[nodes], self._child_count[nodes]),
            self._child_count[nodes],
        )

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the input rows covered by the given nodes."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]


def _build_net(points: np.ndarray) -> tuple[float, np.ndarray]:
    """Return a node's radius and each point's centre at the next smaller power-of-two radius."""
    radius = float(chord_distance(cosines(points[:1], points).min()))
    if len(points) <= _LEAF_SIZE or radius < DISTANCE_TOLERANCE:
        return radius, np.arange(len(points))
    cover_radius = 2 ** (np.ceil(np.log2(radius - DISTANCE_TOLERANCE / 2)) - 1)
    covers = cosines(points, points) >= 1 - cover_radius**2 / 2
    assignments = np.arange(len(points))
    uncovered = covers.sum(axis=1) >= _MIN_COVERED_POINTS
    for centre in np.flatnonzero(uncovered):
        if uncovered[centre]:
            newly_covered = covers[centre] & uncovered
            assignments[newly_covered], uncovered[newly_covered] = centre, False
    return radius, assignments


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> np.ndarray:
    """Return a mask of the ``left`` by ``right`` row pairs with cosine similarity >= ``threshold``.

    Both trees are traversed together. A node pair is pruned if the distance between its centres
    exceeds the distance threshold plus both radii, and accepted in full if even its furthest points
    must match. Only pairs of leaves are tested directly against the cosine threshold.
    """
    matches = np.zeros((len(left.order), len(right.order)), bool)
    max_distance = chord_distance(threshold)
    root = np.zeros(1, np.int64)
    rounding_error = (left.points.shape[1] + 2) * float(np.finfo(np.float32).eps)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, candidates = stack.pop()
        # Prune nodes that are too far from the entire batch before computing pairwise bounds.
        prune_bound = (
            max_distance
            + left.radii[left_nodes].max()
            + right.radii[right_nodes]
            + DISTANCE_TOLERANCE
        )
        max_cosine = (
            (left.directions[left_nodes] @ right.directions[right_nodes].T)
            .max(axis=0)
            .astype(float)
        )
        in_range = chord_distance(max_cosine + rounding_error) <= prune_bound
        right_nodes = right_nodes[in_range]
        candidates = candidates[:, in_range]

        cosine = cosines(
            left.points[left.starts[left_nodes]],
            right.points[right.starts[right_nodes]],
        )
        distance = chord_distance(cosine)
        radius_sum = (
            left.radii[left_nodes, None] + right.radii[right_nodes] + DISTANCE_TOLERANCE
        )
        is_leaf = left.sizes[left_nodes] == 1
        is_leaf_pair = is_leaf[:, None] & (right.sizes[right_nodes] == 1)
        accepted = candidates & np.where(
            is_leaf_pair, cosine >= threshold, distance + radius_sum <= max_distance
        )
        if accepted.any():
            point_mask = accepted.repeat(left.sizes[left_nodes], axis=0).repeat(
                right.sizes[right_nodes], axis=1
            )
            matches[
                np.ix_(left.rows(left_nodes), right.rows(right_nodes))
            ] |= point_mask

        candidates = (
            candidates
            & ~is_leaf_pair
            & ~accepted
            & (distance - radius_sum <= max_distance)
        )
        is_active = candidates.any(axis=1)
        # Process leaves together. Expand each internal node separately, with only its own candidates.
        for rows in filter(
            len,
            [np.flatnonzero(is_active & is_leaf), *np.argwhere(is_active & ~is_leaf)],
        ):
            columns = np.flatnonzero(candidates[rows].any(axis=0))
            left_children, left_counts = left.children(left_nodes[rows])
            right_children, right_counts = right.children(right_nodes[columns])
            child_candidates = (
                candidates[np.ix_(rows, columns)]
                .repeat(left_counts, 0)
                .repeat(right_counts, 1)
            )
            radius_order = np.argsort(left.radii[left_children], kind="stable")
            for start in range(0, len(left_children), _ROWS_PER_BATCH):
                batch = radius_order[start : start + _ROWS_PER_BATCH]
                stack.append(
                    (left_children[batch], right_children, child_candidates[batch])
                )
    return matches
