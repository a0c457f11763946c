from unittest.mock import Mock

import numpy as np
import pytest

from billwright.llm import cover_tree
from billwright.llm.cover_tree import CoverTree, find_similar_pairs
from billwright.llm.jobs import group_near_vectors
from billwright.llm.links import in_tiles
from billwright.llm.near_vectors import cluster_by_cosine
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    VECTOR_SCHEMA,
    index_by_id,
    brute_force_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_clustered_vectors(seed, count, dimensions, clusters=20):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, dimensions))[
        rng.integers(clusters, size=count)
    ]
    return centres + rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 0.02, 0.15], (count, 1)
    )


def brute_force_vector_clusters(points, labels):
    is_similar = l2_normalize(points) @ l2_normalize(points).T >= 0.98
    components = brute_force_components(
        range(len(points)), lambda a, b: labels[a] == labels[b] and is_similar[a, b]
    )
    return {
        n: (degree, component_id, n == component_id)
        for n, (component_id, degree) in components.items()
    }


def test_nodes_cover_their_points_and_radii_halve():
    tree = CoverTree(make_clustered_vectors(0, 600, 6))
    points = l2_normalize(tree.points)
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        distances = np.linalg.norm(points[start : start + size] - points[start], axis=1)
        assert distances.max() <= tree.radii[node] + 1e-7
        children = tree.children(np.array([node]))[0]
        assert tree.sizes[children].sum() == size and tree.starts[children[0]] == start
        if tree.radii[node] > 1e-6:
            assert (
                tree.radii[children].max()
                <= 2 ** np.ceil(np.log2(tree.radii[node])) / 2 + 1e-7
            )


@pytest.mark.parametrize("width", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.98])
def test_dual_tree_traversal_matches_brute_force(width, threshold):
    left, right = np.split(make_clustered_vectors(width, 900, width), [400])
    is_similar = find_similar_pairs(CoverTree(left), CoverTree(right), threshold)
    assert (
        is_similar == (l2_normalize(left) @ l2_normalize(right).T >= threshold)
    ).all()


@pytest.mark.parametrize("width", [2, 64, 1024])
def test_classifies_pairs_within_float32_epsilon_of_threshold(width):
    rng = np.random.default_rng(width)
    for cosine in 0.98 + np.tile([1e-11, -1e-11], 50):
        left, orthogonal = np.linalg.qr(rng.normal(size=(width, 2)))[0].T
        right = cosine * left + np.sqrt(1 - cosine**2) * orthogonal
        is_similar = find_similar_pairs(
            CoverTree(left[None]), CoverTree(right[None]), 0.98
        )
        assert is_similar.item() == (cosine > 0.98)


def test_bounds_prune_most_pairs_of_clustered_vectors(monkeypatch):
    tree = CoverTree(make_clustered_vectors(0, 2000, 32, clusters=50))
    pair_counts = []
    original_cosines = cover_tree.cosines
    monkeypatch.setattr(
        cover_tree,
        "cosines",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_cosines(a, b),
    )
    find_similar_pairs(tree, tree, 0.98)
    assert sum(pair_counts) < 0.05 * 2000**2


@pytest.mark.parametrize("width", [3, 32])
def test_skewed_labels_and_duplicates_with_small_tiles(spark, as_at_scale, width):
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [make_clustered_vectors(1, 500, width), rng.normal(size=(700, width))]
    )
    points[500:650] = points[0]
    points[650:900] = points[1] + rng.normal(size=(250, width)) * 0.03
    labels = [min(n % 5, 1) for n in range(len(points))]
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, zip(range(len(points)), points.tolist(), labels)
    )
    assert index_by_id(
        cluster_by_cosine(vectors_df, tile_vectors=90)
    ) == brute_force_vector_clusters(points, labels)


@pytest.mark.parametrize("tile_vectors", [None, 5000])
def test_multiple_trees_per_tile(spark, tile_vectors):
    noise = np.random.default_rng(0).normal(size=(8000, 8))
    points = np.concatenate([make_clustered_vectors(2, 4000, 8, clusters=400), noise])
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )

    actual = index_by_id(cluster_by_cosine(vectors_df, tile_vectors=tile_vectors))

    unit_vectors = l2_normalize(points)
    neighbours = [
        np.flatnonzero(unit_vectors @ unit_vector >= 0.98)
        for unit_vector in unit_vectors
    ]
    component_ids, previous_ids = np.arange(len(points)), None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.array([component_ids[ids].min() for ids in neighbours]),
            component_ids,
        )
    assert actual == {
        n: (len(neighbours[n]) - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    }


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(
    spark, as_at_scale, monkeypatch
):
    in_tiles_spy = Mock(wraps=in_tiles)
    monkeypatch.setattr("billwright.llm.near_vectors.in_tiles", in_tiles_spy)
    noise_scale = np.repeat([0.01, 0.2, 3], [1000, 15, 15])[:, None]
    points = 1 + np.random.default_rng(0).normal(size=(1030, 16)) * noise_scale
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )

    assert index_by_id(
        cluster_by_cosine(vectors_df, tile_vectors=40)
    ) == brute_force_vector_clusters(points, [0] * len(points))
    # An all-pairs comparison would replicate each vector to 26 tiles.
    assert in_tiles_spy.call_args.args[0].selectExpr("sum(size(tiles))").first()[
        0
    ] < 2 * len(points)


def test_edge_case_vectors_form_singleton_clusters(spark):
    clustered_rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300, 1e299], 0),
        (3, [1e-300], 0),
    ]
    singleton_rows = [
        (4, [1.0, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, -0.21], 0),
    ]
    singleton_rows += [
        (10 + n, vector, 0) for n, vector in enumerate(EDGE_CASE_VECTORS * 2)
    ]
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [*clustered_rows, *singleton_rows, (None, [1.0, 0.0], 0)]
    )
    assert index_by_id(cluster_by_cosine(with_conflicting_columns(vectors_df))) == {
        **{n: (2, 1, n == 1) for n, *_ in clustered_rows},
        **{n: (0, n, True) for n, *_ in singleton_rows},
    }


def test_empty_input(spark):
    assert cluster_by_cosine(create_df(spark, VECTOR_SCHEMA, [])).collect() == []


def test_sample_embeddings_match_brute_force(spark, small_tables):
    rows = sorted(
        read_table_rows(small_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    labels = [row["label"] for row in rows]
    assert index_by_id(
        group_near_vectors(spark, small_tables)
    ) == brute_force_vector_clusters(points, labels)
