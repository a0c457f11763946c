"""Approximate nearest neighbour search over balanced posting lists.

Vectors are assigned to the centroids of equal-sized clusters, and boundary vectors are replicated
across several. A query finds nearby centroids through an in-memory graph, and scans only the
posting lists whose centroid distance is within a pruning ratio of the nearest. See Chen et al.,
"SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021).

Posting lists with neighbouring centroids form a shard. A query is sent to a shard once, however
many of its lists it scans, and only the top k vectors across the whole shard are returned.

The best pruning ratio depends on the data, so it is calibrated: a brute-force search over all rows
gives the ground truth for some probe vectors, and the smallest ratio that meets the target recall
is chosen. Entry points are then added to the graph until graph search meets that target too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, sort_array

from billwright.llm.arrays import (
    apply_in_slices,
    lists,
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from billwright.llm.centroids import (
    ENTRY_POINT_STRIDES,
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest,
)
from billwright.llm.corpus import hash_fraction, deduplicate_by_id
from billwright.llm.links import (
    CORE,
    VISITOR,
    in_tiles,
    split_index_and_probe_rows,
    assign_tiles,
)
from billwright.llm.vectors import (
    VALID_EMBEDDING_PREDICATE,
    to_padded_matrix,
    squared_distances,
    tile_size,
)
from billwright.operators.aggregates import aggregate
from billwright.operators.ordering import top_n_rows
from billwright.storage.scratch import checkpoint_to_parquet

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Beam width of the graph search, and the minimum number of lists scanned regardless of the ratio.
_BEAM_WIDTH = 8
_QUERIES_PER_BATCH = 256
_QUERIES_PER_MERGE = 4096
_DIFFERENCES_PER_BATCH = 1 << 21

# Parallel arrays of queries, matched vectors and their distances.
_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_HITS = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


@dataclass(frozen=True)
class PostingIndex:
    """Checkpointed ``postings`` for all valid vectors, and the ``graph`` of their centroids.

    ``recall`` is the graph search's recall on the probe vectors at the pruning ``ratio``, and
    ``list_length`` is an upper bound on the average posting list length.
    """

    postings: DataFrame
    graph: CentroidGraph
    ratio: float
    recall: float
    list_length: int

    def search(
        self, queries: DataFrame, k: int = 10, tile_vectors: int | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        The score is the exact Euclidean distance in double precision, and ties go to the lower
        id. A query never matches the vector with its own ``vec_id``. Queries are preprocessed like
        the vectors in :func:`build_index`. Large or heavily queried shards are split into tiles of
        about ``tile_vectors`` per side. The tile size never affects results and by default is
        derived from the vector dimension.
        """
        graph = self.graph
        ratio = self.ratio
        dim = self.graph.centroids.shape[1]
        capacity = tile_vectors or tile_size(dim)

        def select_posting_lists(embeddings: pa.Array) -> pa.Array:
            list_ids = [
                graph.search(row[:dim], ratio, _BEAM_WIDTH)
                for row in to_padded_matrix(embeddings, dim)
            ]
            return lists(
                np.concatenate(list_ids).astype("i4"),
                sizes_to_offsets(list(map(len, list_ids))),
            )

        lists_col = apply_in_slices(
            select_posting_lists, col("embedding"), "array<int>", size=1 << 16
        )
        routed_df = _select_valid_vectors(queries).withColumns(
            {"lists": lists_col, "role": lit(VISITOR)}
        )
        combined_df = checkpoint_to_parquet(routed_df).unionByName(
            self.postings.withColumn("role", lit(CORE))
        )
        tiles = assign_tiles(
            _explode_by_shard(combined_df, max(capacity // self.list_length, 1)),
            "1",
            capacity,
        )
        hits_df = in_tiles(tiles, lambda tile: _scan(tile, k), _HITS_SCHEMA)
        # Deduplicate hits, since a replicated boundary vector can match in several shards.
        return _rank_top_k(
            aggregate(hits_df, ["query_id", "vec_id"], score="min(score)"), k
        )


def build_index(
    vectors: DataFrame,
    target_recall: float = 0.97,
    k: int = 10,
    list_size: int = 256,
    max_replicas: int = 4,
    boundary_ratio: float = 1.05,
    sample_rows: int = 65_536,
    probe_rows: int = 256,
    seed: int = 0,
) -> PostingIndex:
    """Build an index calibrated to reach ``target_recall`` on the ``k`` nearest neighbours.

    Centroids are fitted on at most ``sample_rows`` vectors, one per ``list_size`` vectors but at
    most one per eight sampled rows. Each vector is assigned to up to ``max_replicas`` centroids
    within ``boundary_ratio`` times the distance to its nearest. The pruning ratio and recall are
    measured on at most ``probe_rows`` vectors.

    Vectors that are null, zero or contain a null or non-finite component are dropped, and shorter
    ones are zero-padded. Ids are handled by :func:`.corpus.deduplicate_by_id` and other columns
    are ignored. Searching an empty index returns no rows.
    """
    valid_df = _select_valid_vectors(vectors)
    num_vectors, dim = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    sample_key = hash_fraction("id", seed)
    sampled_df = valid_df.filter(
        f"{sample_key} * {num_vectors} < {sample_rows:d}"
    ).orderBy(expr(sample_key))
    sample = sampled_df.limit(sample_rows).toArrow()
    points = (
        to_padded_matrix(sample["embedding"], dim)
        if len(sample)
        else np.zeros((1, dim))
    )
    num_centroids = max(min(-(-num_vectors // list_size), len(points) // 8), 1)
    centroids = fit_balanced_centroids(
        points, num_centroids, np.random.default_rng(seed)
    )
    # Deduplicate while preserving the bisection order, which keeps nearby centroids adjacent.
    centroids = centroids[np.sort(np.unique(centroids, axis=0, return_index=True)[1])]

    def assign_posting_lists(embeddings: pa.Array) -> pa.Array:
        list_ids, distances = find_nearest(
            to_padded_matrix(embeddings, dim), centroids, max_replicas
        )
        in_range = ~(distances > boundary_ratio * distances[:, :1])
        return lists(
            list_ids[in_range].astype(np.int32), sizes_to_offsets(in_range.sum(axis=1))
        )

    lists_col = apply_in_slices(assign_posting_lists, col("embedding"), "array<int>")
    postings = checkpoint_to_parquet(valid_df.withColumn("lists", lists_col))
    list_length = num_vectors * max_replicas // len(centroids) + 1
    probes = _build_recall_probes(postings, sample[:probe_rows], dim, k)
    if probes is None:
        return PostingIndex(
            postings, CentroidGraph.of(centroids), 1.0, 1.0, list_length
        )
    ratio = float(
        np.quantile(probes.needed_ratios(centroids), target_recall, method="higher")
    )
    for stride in ENTRY_POINT_STRIDES:
        graph = CentroidGraph.of(centroids, stride)
        if (measured_recall := probes.recall(graph, ratio)) >= target_recall:
            break
    return PostingIndex(postings, graph, ratio, measured_recall, list_length)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        vectors.selectExpr("bigint(vec_id) AS id", "embedding"), "id"
    ).filter(VALID_EMBEDDING_PREDICATE)


@dataclass(frozen=True)
class _RecallProbes:
    """Probe vectors with ground-truth neighbours, used to measure recall.

    ``filed`` holds parallel arrays of probe indices and their neighbours' posting list ids.
    ``starts`` holds the offset of each neighbour's entries in those arrays.
    """

    points: np.ndarray
    filed: tuple[np.ndarray, np.ndarray]
    starts: np.ndarray

    def needed_ratios(self, centroids: np.ndarray) -> np.ndarray:
        """Return the minimum ratio at which exact centroid search reaches each true neighbour."""
        distances = np.array(
            [np.linalg.norm(centroids - point, axis=1) for point in self.points]
        )
        beam_distances = np.sort(distances, axis=1)[:, :_BEAM_WIDTH]
        ratios = distances / np.maximum(
            beam_distances[:, :1], np.finfo(np.float32).tiny
        )
        # Round up so that the list that determines the ratio is not pruned.
        ratios = np.nextafter(ratios, np.inf)
        ratios[distances <= beam_distances[:, -1:]] = 1
        return np.minimum.reduceat(ratios[self.filed], self.starts)

    def recall(self, graph: CentroidGraph, ratio: float) -> float:
        """Return the fraction of true neighbours in the posting lists selected by graph search."""
        is_scanned = np.zeros((len(self.points), len(graph.centroids)), bool)
        for probe_idx, point in enumerate(self.points):
            is_scanned[probe_idx, graph.search(point, ratio, _BEAM_WIDTH)] = True
        return float(np.logical_or.reduceat(is_scanned[self.filed], self.starts).mean())


def _build_recall_probes(
    postings: DataFrame, probes: pa.Table, dim: int, k: int
) -> _RecallProbes | None:
    """Find the probes' ground-truth neighbours by brute force, or return None if there are none."""
    ids = probes["id"].to_numpy()
    points = to_padded_matrix(probes["embedding"], dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding", 1 << 18):
            vectors = to_padded_matrix(batch["embedding"], points.shape[1])
            probe_idx, row_idx, scores = _exact_knn(
                points, ids, vectors, batch["id"].to_numpy(), k
            )
            hits = {
                "query_id": probe_idx,
                "vec_id": batch["id"].take(row_idx),
                "score": scores,
            }
            yield pa.record_batch({**hits, "lists": batch["lists"].take(row_idx)})

    ground_truth = _rank_top_k(
        postings.mapInArrow(brute_force_search, f"{_HITS_SCHEMA}, lists array<int>"), k
    )
    ground_truth = ground_truth.toArrow().combine_chunks()
    if not len(ground_truth):
        return None
    list_ids = ground_truth["lists"].chunk(0)
    sizes = np.asarray(list_ids.value_lengths())
    pairs = ground_truth["query_id"].to_numpy()[parent_row_indices(sizes)], np.asarray(
        list_ids.flatten()
    )
    return _RecallProbes(points, pairs, sizes_to_offsets(sizes)[:-1])


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_rows(hits_df, ["score", "vec_id"], k, per=["query_id"])
    return top_k_df.selectExpr(
        "query_id", "position AS rank", "* EXCEPT (query_id, position)"
    )


def _explode_by_shard(df: DataFrame, lists_per_shard: int) -> DataFrame:
    """Explode each row by shard, with the shard id as ``group`` and only that shard's ``lists``."""
    shard_expr = f"get(lists, {{}}) DIV {lists_per_shard:d}".format
    boundaries_expr = f"filter(sequence(0, size(lists)), i -> NOT {shard_expr('i')} <=> {shard_expr('i - 1')})"
    slice_expr = "slice(lists, borders[i] + 1, next - borders[i])"
    shard_lists_expr = (
        f"transform(slice(borders, 2, size(borders)), (next, i) -> {slice_expr})"
    )
    return (
        df.withColumn("lists", sort_array("lists"))
        .selectExpr("*", f"{boundaries_expr} AS borders")
        .selectExpr("role", "id", "embedding", f"explode({shard_lists_expr}) AS lists")
        .selectExpr("*", f"{shard_expr(0)} AS group")
    )


def _scan(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest vectors from its selected posting lists in the tile."""
    ids = tile["id"].to_numpy()
    vectors = to_padded_matrix(tile["embedding"])
    index_rows, probe_rows = split_index_and_probe_rows(tile)
    rows_by_list = _group_by_posting_list(tile, index_rows)
    results = [_NO_HITS]
    for batch in np.array_split(probe_rows, len(probe_rows) // _QUERIES_PER_MERGE + 1):
        hits = [_NO_HITS]
        for list_id, query_rows in _group_by_posting_list(tile, batch).items():
            rows = rows_by_list.get(list_id, index_rows[:0])
            query_ids, row_ids = ids[query_rows], ids[rows]
            query_idx, row_idx, scores = _exact_knn(
                vectors[query_rows], query_ids, vectors[rows], row_ids, k
            )
            hits.append((query_ids[query_idx], row_ids[row_idx], scores))
        results.append(_merge_hits(hits, k))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _group_by_posting_list(tile: pa.Table, rows: np.ndarray) -> dict[int, np.ndarray]:
    row_lists = tile["lists"].chunk(0).take(rows)
    list_ids = np.asarray(row_lists.flatten())
    row_idx = rows.repeat(np.asarray(row_lists.value_lengths()))
    return {
        list_id: row_idx[list_ids == list_id]
        for list_id in np.unique(list_ids).tolist()
    }


def _merge_hits(hits: list[_Hits], k: int) -> _Hits:
    """Merge and deduplicate hits, keeping the ``k`` nearest vectors for each query."""
    query_ids, vector_ids, scores = map(np.concatenate, zip(*hits))
    order = np.lexsort((vector_ids, scores, query_ids))
    order = order[run_start_mask(query_ids[order]) | run_start_mask(vector_ids[order])]
    top_k = order[
        concat_ranges(0, np.unique(query_ids[order], return_counts=True)[1]) < k
    ]
    return query_ids[top_k], vector_ids[top_k], scores[top_k]


def _exact_knn(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vector_ids: np.ndarray,
    k: int,
) -> _Hits:
    """Return query indices, vector indices and exact distances for each query's top ``k``.

    Candidates are preselected with a matrix product, with a tolerance for its rounding error.
    """
    hits = [_NO_HITS]
    for start in range(0, len(queries) if len(vectors) else 0, _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        sq_distances = squared_distances(batch, vectors)
        kth = min(k, len(vectors) - 1)
        tolerance = 1e-12 * ((batch**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
        threshold = np.partition(sq_distances, kth, axis=1)[:, kth] + tolerance
        non_self_mask = query_ids[start : start + len(batch), None] != vector_ids
        query_idx, row_idx = np.nonzero(
            non_self_mask & ~(sq_distances > threshold[:, None])
        )

        num_chunks = len(query_idx) * vectors.shape[1] // _DIFFERENCES_PER_BATCH + 1
        pairs = zip(
            np.array_split(query_idx, num_chunks), np.array_split(row_idx, num_chunks)
        )
        scores = np.concatenate(
            [np.linalg.norm(batch[q] - vectors[r], axis=1) for q, r in pairs]
        )
        top_k = np.lexsort((vector_ids[row_idx], scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        hits.append((query_idx[top_k] + start, row_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*hits)))
