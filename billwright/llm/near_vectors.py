"""Exact cosine similarity search for near-duplicate vectors, using cover trees.

The top levels of each label's tree are distributed: a node too large for one task is partitioned
by assigning each vector to the nearest of a set of centres. The vector is also replicated to later
sibling cells within the link distance. A dense cluster of near-duplicates becomes a core, a node
whose radius is half that distance, so all its vectors link without comparison. The remaining nodes
are compared in bounded tiles using the dual-tree traversal in :mod:`.cover_tree`. Larger tiles
shuffle fewer replicas of each vector, so a tile holds several trees and traverses them pairwise.

Pruning depends on the structure of the data. For directions distributed uniformly over many
dimensions, the bounds prune little and the cost approaches that of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billwright.llm.corpus import hash_fraction, deduplicate_by_id
from billwright.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_pairs,
    cosines,
    rescale_vectors,
)
from billwright.llm.links import (
    CORE,
    RESIDENT,
    LINK_COUNT_SCHEMA,
    VISITOR,
    group_exact_duplicates,
    count_core_links,
    in_tiles,
    assign_components,
    count_tile_links,
    split_index_and_probe_rows,
    assign_tiles,
)
from billwright.llm.vectors import (
    VALID_EMBEDDING_PREDICATE,
    to_padded_matrix,
    tile_size,
    get_max_dimension,
)
from billwright.operators.aggregates import count_rows
from billwright.operators.joins import lookup_join
from billwright.storage.scratch import checkpoint_to_parquet

# Approximate sample size for selecting an oversized node's centres. The choice of centres affects
# the number of comparisons, never the results.
_NET_SAMPLE_SIZE = 1024
_MAX_CHILDREN = 64

# Groups that are still oversized at this depth are hash-partitioned into tiles by id.
_MAX_SPLIT_DEPTH = 8

# Memory use for tree construction and dual-tree traversal is quadratic in this value.
_MAX_TREE_VECTORS = 2048

# A vector may be replicated to every child node, so split in batches of this fraction of a tile.
_DESCENT_FRACTION = 1 / 16

# Parallel arrays: row index in the node, assigned child, and role in that child.
_ChildAssignments = tuple[np.ndarray, np.ndarray, np.ndarray]


def cluster_by_cosine(
    vectors: DataFrame, threshold: float = 0.98, tile_vectors: int | None = None
) -> DataFrame:
    """Cluster vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors link if they share a ``label`` and their double-precision cosine similarity is at
    least ``threshold``. Each connected component is identified by its lowest id, which is kept.

    A vector has no links if its label is null, or if it is null, zero or contains a null or
    non-finite element. Shorter vectors are zero-padded. Ids are handled as in
    :func:`.corpus.deduplicate_by_id`, other columns are ignored, and empty input yields no rows.
    ``tile_vectors`` bounds per-task memory without affecting results; its default is derived from
    the vector dimension.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    rows = deduplicate_by_id(
        vectors.selectExpr("bigint(vec_id) AS id", "label", "embedding"), "id"
    )
    content_sql = f"if(label IS NOT NULL AND {VALID_EMBEDDING_PREDICATE}, struct(label, embedding), NULL) AS content"
    members = group_exact_duplicates(rows.selectExpr("id", content_sql), ["content"])
    canonical_rows = rows.filter(
        f"label IS NOT NULL AND {VALID_EMBEDDING_PREDICATE}"
    ).join(members.filter("id = original"), "id")
    points = checkpoint_to_parquet(
        canonical_rows.selectExpr(
            "concat(':', label) AS group",
            f"{RESIDENT} AS role",
            "id",
            "copies",
            "embedding",
        )
    )
    dimension = get_max_dimension(points)
    capacity = tile_vectors or tile_size(dimension)
    leaves = _split_oversized_groups(
        points,
        dimension,
        float(chord_distance(threshold)) + DISTANCE_TOLERANCE,
        capacity,
    )
    tiles = assign_tiles(leaves, "1", capacity)
    link_counts = in_tiles(
        tiles,
        lambda tile: count_tile_links(tile, _find_tile_links(tile, threshold)),
        LINK_COUNT_SCHEMA,
    )
    return assign_components(
        members, link_counts.union(count_core_links(leaves))
    ).selectExpr("id AS vec_id", "n_links", "component_id", "id = component_id AS kept")


def _split_oversized_groups(
    points: DataFrame, dimension: int, reach: float, capacity: int
) -> DataFrame:
    """Split groups with more than ``capacity`` ``RESIDENT`` rows, one tree level at a time."""
    columns, leaves = points.columns, []
    batch_size = max(int(capacity * _DESCENT_FRACTION), _MAX_CHILDREN)

    def select_group_centres(sample: pa.Table) -> pa.Table:
        vectors = rescale_vectors(
            to_padded_matrix(sample.sort_by("id")["embedding"], dimension)
        )
        max_centres = min(
            2 * sample["row_count"][0].as_py() // capacity + 1, _MAX_CHILDREN
        )
        centres = _select_centres(vectors, max_centres, reach)
        centre_table = pa.table(
            {"group": sample["group"][:1], "centres": [centres.ravel()]}
        )
        return centre_table if len(centres) else centre_table[:0]

    def assign_to_children(batch: pa.Table, centre_table: pa.Table) -> pa.Table:
        batch = batch.select(columns)
        if not len(batch):
            return batch
        centres = to_padded_matrix(centre_table["centres"]).reshape(-1, dimension)
        vectors = rescale_vectors(to_padded_matrix(batch["embedding"], dimension))
        roles = batch["role"].to_numpy()
        partition_fn = _assign_voronoi_cells if len(centres) > 1 else _partition_by_core
        rows, children, roles = partition_fn(vectors, roles, centres, reach)
        child_keys = pa.array(
            [f"{child}.{centre_table['group'][0]}" for child in range(_MAX_CHILDREN)]
        )
        assigned = batch.take(rows).set_column(0, "group", child_keys.take(children))
        return assigned.set_column(1, "role", [roles.astype(np.int32)])

    for level in range(_MAX_SPLIT_DEPTH):
        resident_rows = points.filter(f"role = {RESIDENT}")
        oversized_groups = count_rows(resident_rows, ["group"]).filter(
            f"row_count > {capacity}"
        )
        sampled = lookup_join(
            resident_rows,
            oversized_groups,
            ["group"],
            "inner",
            hot_keys_in=resident_rows,
        ).filter(f"{hash_fraction('id', level)} * row_count < {_NET_SAMPLE_SIZE}")
        group_centres = checkpoint_to_parquet(
            sampled.groupBy("group").applyInArrow(
                select_group_centres, "group string, centres array<double>"
            )
        )
        if group_centres.isEmpty():
            break
        group_centres = group_centres.join(
            count_rows(points, ["group"]), "group"
        ).selectExpr(
            "group", "centres", f"int(row_count DIV {batch_size}) + 1 AS parts"
        )
        batch_counts = checkpoint_to_parquet(group_centres.drop("centres"))
        joined = lookup_join(points, batch_counts, ["group"], hot_keys_in=points)
        leaves.append(joined.filter("parts IS NULL").drop("parts"))
        salted_points = joined.filter("parts > 0").selectExpr(
            "*", "pmod(hash(id), parts) AS part"
        )
        replicated_centres = group_centres.selectExpr(
            "group", "centres", "explode(sequence(0, parts - 1)) AS part"
        )
        cogrouped = salted_points.groupBy("group", "part").cogroup(
            replicated_centres.groupBy("group", "part")
        )
        points = checkpoint_to_parquet(
            cogrouped.applyInArrow(assign_to_children, points.schema)
        )
    return (
        checkpoint_to_parquet(reduce(DataFrame.unionByName, leaves, points))
        if leaves
        else points
    )


def _select_centres(points: np.ndarray, max_centres: int, reach: float) -> np.ndarray:
    """Select up to ``max_centres`` centres by farthest-first traversal.

    Return a single centre if at least a quarter of the points form a core. Return no centres if
    most points are within ``reach`` of each other but form no core, as cells cannot separate them.
    """
    distances = chord_distance(cosines(points, points))
    centre_indices = [int((distances <= reach).sum(axis=1).argmax())]
    min_distances = distances[centre_indices[0]]
    neighbours = points[min_distances <= reach]
    mean_direction = (
        neighbours / np.linalg.norm(neighbours, axis=1, keepdims=True)
    ).sum(axis=0, keepdims=True)
    if (
        mean_direction.any()
        and _in_core(chord_distance(cosines(points, mean_direction)), reach).mean()
        >= 0.25
    ):
        return mean_direction
    if np.median(min_distances) <= reach:
        return points[:0]
    while len(centre_indices) < max_centres and min_distances.max() > reach:
        centre_indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(min_distances, distances[centre_indices[-1]])
    return points[centre_indices]


def _in_core(distances: np.ndarray, reach: float) -> np.ndarray:
    return distances <= reach / 2 - DISTANCE_TOLERANCE


def _partition_by_core(
    points: np.ndarray, roles: np.ndarray, centre: np.ndarray, reach: float
) -> _ChildAssignments:
    """Assign ``RESIDENT`` points within the core radius to child 0 and all others to child 1.

    Non-core points close enough to link with the core are replicated to child 0 as ``VISITOR``.
    """
    distances = chord_distance(cosines(points, centre)[:, 0])
    is_core = (roles == RESIDENT) & _in_core(distances, reach)
    rows, children = np.nonzero(np.column_stack([distances <= 1.5 * reach, ~is_core]))
    return (
        rows,
        children,
        np.select([children == 1, is_core[rows]], [roles[rows], CORE], VISITOR),
    )


def _assign_voronoi_cells(
    points: np.ndarray, roles: np.ndarray, centres: np.ndarray, reach: float
) -> _ChildAssignments:
    """Assign each point to the Voronoi cells within ``reach``, keeping its role in its own cell.

    The distance to the hyperplane bisecting two centres is a lower bound on the distance to the
    other cell. ``RESIDENT`` points are replicated only to later cells, so each pair is compared once.
    """
    similarities = cosines(points, centres)
    nearest_cell = similarities.argmax(axis=1)
    centre_distances = chord_distance(cosines(centres, centres))[nearest_cell]
    within_reach = (
        similarities.max(axis=1, keepdims=True) - similarities
        <= reach * centre_distances
    )
    first_cell = np.where(roles == RESIDENT, nearest_cell, 0)
    rows, children = np.nonzero(
        within_reach & (np.arange(len(centres)) >= first_cell[:, None])
    )
    return (
        rows,
        children,
        np.where(children == nearest_cell[rows], roles[rows], VISITOR),
    )


def _find_tile_links(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    index_rows, probe_rows = split_index_and_probe_rows(tile)
    if not len(index_rows) or not len(probe_rows):
        return
    vectors = rescale_vectors(to_padded_matrix(tile["embedding"]))
    shared_rows = np.intersect1d(index_rows, probe_rows)
    shared_trees, index_trees, probe_trees = (
        list(_build_cover_trees(vectors, rows))
        for rows in (
            shared_rows,
            np.setdiff1d(index_rows, shared_rows),
            np.setdiff1d(probe_rows, shared_rows),
        )
    )
    # Rounding can make a comparison asymmetric, so use one result for both directions of a pair.
    for rows, tree in shared_trees:
        adjacency = find_similar_pairs(tree, tree, threshold)
        np.fill_diagonal(adjacency, False)
        yield from _iter_linked_rows(adjacency & adjacency.T, rows, rows)
    for (rows, tree), (columns, other_tree) in combinations(shared_trees, 2):
        adjacency = find_similar_pairs(tree, other_tree, threshold)
        yield from chain(
            _iter_linked_rows(adjacency, rows, columns),
            _iter_linked_rows(adjacency.T, columns, rows),
        )
    directed_pairs = chain(
        product(shared_trees, index_trees),
        product(probe_trees, shared_trees + index_trees),
    )
    for (rows, tree), (columns, other_tree) in directed_pairs:
        yield from _iter_linked_rows(
            find_similar_pairs(tree, other_tree, threshold), rows, columns
        )


def _build_cover_trees(
    vectors: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, CoverTree]]:
    """Yield (rows, tree) pairs, recursively bisecting oversized sets between two distant pivots."""
    points = vectors[rows]
    if len(rows) > _MAX_TREE_VECTORS:
        pivot_a_cosines = cosines(
            points, points[[cosines(points, points[:1]).argmin()]]
        )
        pivot_b_cosines = cosines(points, points[[pivot_a_cosines.argmin()]])
        for half in np.array_split(
            rows[np.argsort((pivot_a_cosines - pivot_b_cosines)[:, 0])], 2
        ):
            yield from _build_cover_trees(vectors, half)
    elif len(rows):
        yield rows, CoverTree(points)


def _iter_linked_rows(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for row in np.flatnonzero(adjacency.any(axis=1)):
        yield rows[row], columns[adjacency[row]]
