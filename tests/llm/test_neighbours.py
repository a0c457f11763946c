from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from billwright.llm.centroids import CentroidGraph, fit_balanced_centroids, find_nearest
from billwright.llm.jobs import find_neighbours
from billwright.llm.links import in_tiles
from billwright.llm.neighbours import build_index
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    VECTOR_SCHEMA,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df


def make_vectors_df(spark, vectors):
    return create_df(
        spark, VECTOR_SCHEMA, [(n, vector, None) for n, vector in enumerate(vectors)]
    )


def compute_recall(results, points, query_ids):
    """Return recall@10 against brute force, asserting that scores are exact and correctly ranked."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert sorted(rows, key=lambda row: (row.score, row.vec_id)) == rows
        ids = [row.vec_id for row in rows]
        assert [row.score for row in rows] == pytest.approx(distances[ids], rel=1e-14)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_clusters_are_balanced_on_skewed_data():
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [rng.normal(size=(2800, 8)), rng.normal(30, 5, size=(400, 8))]
    )
    sizes = np.bincount(
        find_nearest(points, fit_balanced_centroids(points, 32, rng), 1)[0].ravel()
    )
    assert len(sizes) == 32 and sizes.max() < 170


def test_graph_search_finds_centroids_within_distance_ratio():
    centroids, queries = np.split(
        np.random.default_rng(0).normal(size=(1050, 12)), [1000]
    )
    graph = CentroidGraph.of(centroids)
    expected_count = 0
    hits = 0
    for query in queries:
        distances = np.linalg.norm(centroids - query, axis=1)
        centroid_ids = graph.search(query, 1.4, 8)
        within_ratio = distances <= 1.4 * distances.min()
        assert len(centroid_ids) <= max(within_ratio.sum(), 8) + 2
        expected_count = expected_count + within_ratio.sum()
        hits = hits + within_ratio[centroid_ids].sum()
    assert hits / expected_count > 0.99


@pytest.mark.parametrize(("width", "share_read"), [(8, 0.3), (64, 0.85)])
def test_recall_against_brute_force(spark, as_at_scale, width, share_read):
    """High-dimensional noise has no cluster structure, so it requires probing most posting lists."""
    points = np.random.default_rng(width).normal(size=(4000, width))
    vectors_df = make_vectors_df(spark, points.tolist())
    index = build_index(vectors_df, list_size=40, sample_rows=2000)

    results = index.search(
        vectors_df.filter("vec_id % 40 = 0"), tile_vectors=100
    ).collect()

    assert compute_recall(results, points, range(0, 4000, 40)) >= 0.93
    assert index.recall >= 0.97
    posting_stats = index.postings.selectExpr(
        "count(*)", "min(size(lists))", "max(size(lists))"
    ).first()
    assert posting_stats == (4000, 1, 4)
    probe_counts = [
        len(index.graph.search(point, index.ratio, 8)) for point in points[:100]
    ]
    assert np.mean(probe_counts) < share_read * len(index.graph.centroids)


@pytest.fixture
def separated_clusters(spark, tmp_path):
    """Create 48 well-separated clusters, each large enough to fill 40 posting lists of 16 vectors."""
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 20, size=(48, 32)).repeat(640, axis=0)
    points = centres + rng.normal(size=centres.shape)
    path = str(tmp_path / "vectors.parquet")
    pq.write_table(
        pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)}), path
    )
    return points, spark.read.parquet(path)


def test_every_query_has_nonzero_recall_on_large_separated_clusters(separated_clusters):
    points, vectors_df = separated_clusters
    index = build_index(vectors_df, list_size=16)

    results = index.search(vectors_df.filter("vec_id % 100 = 0")).collect()

    recalls = [
        compute_recall(results, points, [query_id])
        for query_id in range(0, len(points), 100)
    ]
    assert min(recalls) > 0
    assert index.recall >= 0.97
    assert np.mean(recalls) == pytest.approx(index.recall, abs=0.02)


def test_index_measures_recall_via_graph_search_and_adds_entry_points(
    separated_clusters, monkeypatch
):
    points, vectors_df = separated_clusters
    original_build_graph = CentroidGraph.of

    def build_index_with_limited_entry_points(min_spacing):
        def build_graph(centroids, spacing=16):
            graph = original_build_graph(centroids, spacing)
            return (
                replace(graph, entries=graph.entries[:1])
                if spacing >= min_spacing
                else graph
            )

        monkeypatch.setattr(CentroidGraph, "of", build_graph)
        return build_index(vectors_df, list_size=16)

    single_entry_index = build_index_with_limited_entry_points(1)
    expanded_index = build_index_with_limited_entry_points(2)

    results = single_entry_index.search(vectors_df.filter("vec_id % 100 = 0")).collect()
    actual_recall = compute_recall(results, points, range(0, len(points), 100))
    assert (
        single_entry_index.recall < 0.9
        and single_entry_index.recall == pytest.approx(actual_recall, abs=0.1)
    )
    assert expanded_index.recall >= 0.97 and len(expanded_index.graph.entries) == len(
        expanded_index.graph.centroids
    )


def test_sharding_reduces_query_replication_without_changing_results(
    spark, monkeypatch
):
    in_tiles_spy = Mock(wraps=in_tiles)
    monkeypatch.setattr("billwright.llm.neighbours.in_tiles", in_tiles_spy)
    vectors_df = make_vectors_df(
        spark, np.random.default_rng(0).normal(size=(5000, 16)).tolist()
    )
    index = build_index(vectors_df, list_size=50)

    by_list, by_shard, unsharded = (
        sorted(index.search(vectors_df, tile_vectors=size).collect())
        for size in (300, 4000, None)
    )

    assert by_list == by_shard == unsharded
    shuffled_row_counts = [call.args[0].count() for call in in_tiles_spy.call_args_list]
    assert (
        shuffled_row_counts[0] > 3 * shuffled_row_counts[1]
        and shuffled_row_counts[2] == 2 * 5000
    )


def test_ties_between_duplicates_are_broken_by_lowest_id(spark, as_at_scale):
    points = np.random.default_rng(0).normal(size=(900, 4))
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, points.tolist())
    results_df = build_index(vectors_df, list_size=30).search(
        vectors_df.filter("vec_id = 6"), 4, tile_vectors=50
    )
    assert sorted(results_df.collect()) == [
        (6, 1, 0, 0),
        (6, 2, 3, 0),
        (6, 3, 9, 0),
        (6, 4, 12, 0),
    ]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_rows = [(10 + n, vector, 1) for n, vector in enumerate(EDGE_CASE_VECTORS)]
    valid_rows = [
        (0, [3.0], None),
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [0.0, 4.0], 2),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, VECTOR_SCHEMA, [*valid_rows, *invalid_rows, (None, [1.0, 1.0], 1)]
        )
    )
    results_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)")
    )
    assert sorted(results_df.collect()) == [(0, 1, 1, 4.0), (0, 2, 2, 5.0)]


def test_empty_index_returns_no_results(spark):
    assert (
        build_index(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [[1.0, 2.0]]))
        .collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, medium_tables):
    rows = sorted(
        read_table_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    results = find_neighbours(spark, medium_tables).collect()
    assert compute_recall(results, points, range(0, len(rows), 100)) >= 0.9
