"""Exact Jaccard similarity self-join of documents on their word shingles.

The join uses prefix filtering: similar sets must share several of their rarest tokens. The steps:

1. Deduplicate documents with identical shingle sets.
2. Build posting lists by prefix token, and drop documents that share too few tokens.
3. Assign each document to a home group keyed by its longest posting list, so that a large cluster
   of near-duplicates produces a few groups instead of many pairs.
4. Aggregate each posting list into one block per group, and have each document probe the other
   groups whose blocks pass the size, position and count filters.
5. Find each large group's core: the sets so close to its consensus set that all pairs must link.
6. Compare the remaining candidates in bounded tiles using :mod:`.skip_index`.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from billwright.functions.quoting import quote_all
from billwright.llm.arrays import (
    parent_row_indices,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from billwright.llm.corpus import (
    select_document_texts,
    deduplicate_by_id,
    join_annotations,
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
from billwright.llm.skip_index import SkipIndex, find_similar_sets
from billwright.llm.words import TokenizedTexts, rolling_hashes, hash_sequences
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.joins import lookup_join
from billwright.operators.ordering import top_n_rows
from billwright.storage.scratch import checkpoint_to_parquet

# Shingles are ordered using a frequency sketch with 2**_SKETCH_BITS one-byte slots.
# The ordering affects the number of comparisons, never the results.
_SKETCH_BITS = 22
_LEVEL_BITS = 5

# Batch size, in shingles, for counting duplicates within a task before the shuffle.
_SKETCH_BATCH_SHINGLES = 1 << 20

# Extend each prefix by one token per this many shingles. Similar sets must then share that many
# more prefix tokens, which filters out documents that only have a passage in common.
_PREFIX_EXTENSION = 16

# Per-document memory overhead, in shingles, so that batches of short documents are bounded too.
_ROW_OVERHEAD = 100
_ROW_COST_SQL = f"size + {_ROW_OVERHEAD}"

# A large group's consensus set is a majority vote over this many members. Any set would be a valid
# centre, so sampling does not affect correctness.
_CONSENSUS_SAMPLE_SIZE = 15


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    tile_shingles: int = 200_000,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingle set holds its distinct n-grams of ``words`` words, with A-Z lowercased, or
    its whole word sequence if that is shorter. Shingles are compared by 64-bit hash. Two documents
    are linked if their similarity is at least ``threshold`` (inclusive). ``component_id`` is the
    lowest id in the connected component, and ``n_links`` counts the directly linked documents.

    Texts are never truncated. A text that is null or has no words has an empty set and no links.
    Ids are handled as in :func:`.corpus.deduplicate_by_id`, other columns are ignored, and empty
    input gives empty output. ``tile_shingles`` bounds task memory and never changes the results.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "threshold must lie above 0 and up to 1, and words must be at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_document_texts(docs)
    members = group_exact_duplicates(
        checkpoint_to_parquet(_compute_fingerprints(texts, words)), ["digest"]
    )
    duplicate_ids = members.filter("id != original").selectExpr("id AS doc_id")
    postings = _build_shared_postings(
        join_annotations(texts, duplicate_ids, "left_anti"),
        texts,
        words,
        exact_threshold,
    )
    assignments = checkpoint_to_parquet(
        _assign_groups(postings, exact_threshold).join(
            members.select("id", "copies"), "id"
        )
    )
    assignments = _flag_core_members(
        assignments, texts, words, exact_threshold, tile_shingles
    )

    tiles = assign_tiles(assignments, _ROW_COST_SQL, tile_shingles).withColumnRenamed(
        "id", "doc_id"
    )
    doc_tiles = aggregate(
        tiles, ["doc_id", "copies"], tiles="flatten(collect_list(tiles))"
    )
    tiled_texts = join_annotations(
        texts, checkpoint_to_parquet(doc_tiles.filter("size(tiles) > 0")), "inner"
    )
    link_counts = in_tiles(
        tiled_texts.withColumnRenamed("doc_id", "id"),
        lambda tile: count_tile_links(
            tile, _find_tile_links(tile, words, exact_threshold)
        ),
        LINK_COUNT_SCHEMA,
    )
    return assign_components(
        members, link_counts.union(count_core_links(assignments))
    ).selectExpr("id AS doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5
) -> DataFrame:
    """Keep the lowest-id document of each :func:`cluster_by_jaccard` cluster, with all columns."""
    clusters = cluster_by_jaccard(docs, threshold, words)
    duplicate_ids = checkpoint_to_parquet(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"struct({quote_all(docs.columns)}) AS row"
    )
    deduplicated = deduplicate_by_id(rows, "doc_id", order=["row.text", "string(row)"])
    return join_annotations(deduplicated, duplicate_ids, "left_anti").select("row.*")


def compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = tokenized.hashes()
    shingles = rolling_hashes(hashes, words)
    sets = []
    for start, size in zip(tokenized.offsets.tolist(), tokenized.sizes.tolist()):
        if size >= words:
            sorted_shingles = np.sort(shingles[start : start + size - words + 1])
            sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        else:
            sets.append(
                hash_sequences(hashes[start : start + size], np.array([size]))[:size]
            )
    return sets


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], words: int, target_shingles: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield document ids and shingle sets in batches of about ``target_shingles`` shingles."""
    ids, sets, buffered_cost = [], [], 0
    for batch in slice_batches(batches, "text"):
        batch_sets = compute_shingle_sets(batch["text"], words)
        ids += batch["doc_id"].to_pylist()
        sets += batch_sets
        buffered_cost += sum(len(s) + _ROW_OVERHEAD for s in batch_sets)
        if buffered_cost >= target_shingles:
            yield ids, sets
            ids, sets, buffered_cost = [], [], 0
    if ids:
        yield ids, sets


def _compute_fingerprints(texts: DataFrame, words: int) -> DataFrame:
    """Compute each shingle set's size and 128-bit digest. The digest is null for an empty set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = compute_shingle_sets(batch["text"], words)
            digests = [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets]
            sizes = [len(s) for s in sets]
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, "binary"),
                }
            )

    return texts.mapInArrow(
        fingerprint_batches, "id bigint, n_shingles bigint, digest binary"
    )


def _build_frequency_sketch(texts: DataFrame, words: int) -> np.ndarray:
    """Build a sketch in which each slot holds the log2 count of its most frequent shingle."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_shingle_batches(
            batches, words, 3 * _SKETCH_BATCH_SHINGLES
        ):
            shingles = np.concatenate(sets)
            shingles.sort()
            repeated, counts = np.unique(
                shingles[~run_start_mask(shingles)], return_counts=True
            )
            is_frequent = counts > 1
            yield pa.record_batch(
                {
                    "shingle": repeated[is_frequent].view("i8"),
                    "times": counts[is_frequent],
                }
            )

    partial_counts = texts.mapInArrow(count_duplicates, "shingle bigint, times bigint")
    slot_counts = aggregate(partial_counts, ["shingle"], times="sum(times)").selectExpr(
        f"int(shiftrightunsigned(shingle, {64 - _SKETCH_BITS})) AS slot", "times"
    )
    level_expr = f"tinyint(least(log2(max(times)), {(1 << _LEVEL_BITS) - 1}))"
    slot_levels = aggregate(slot_counts, ["slot"], level=level_expr).toArrow()
    levels = np.zeros(1 << _SKETCH_BITS, np.uint8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _build_shared_postings(
    unique_texts: DataFrame, texts: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Build (``token``, ``id``) postings for prefix tokens shared by sets of compatible ``size``.

    ``reach`` is the positional filter bound: the size of the largest set that could still link if
    this token were the first one the two sets share.
    """
    levels = _build_frequency_sketch(texts, words)
    numer = threshold.numerator
    denom = threshold.denominator

    def compute_prefix(shingles: np.ndarray) -> np.ndarray:
        level = levels[shingles >> (64 - _SKETCH_BITS)].astype(np.uint64)
        tokens = np.sort(level << (64 - _LEVEL_BITS) | shingles >> _LEVEL_BITS)
        return tokens[
            : len(tokens) * (denom - numer) // denom
            + 1
            + len(tokens) // _PREFIX_EXTENSION
        ]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_batches(
            batches, words, _SKETCH_BATCH_SHINGLES
        ):
            prefixes = [compute_prefix(s) for s in sets]
            lengths, sizes = (
                np.array([len(row) for row in rows]) for rows in (prefixes, sets)
            )
            tokens = np.concatenate(prefixes).view(np.int64)
            doc_indices = parent_row_indices(lengths)
            ids = np.array(doc_ids)[doc_indices]
            size = sizes[doc_indices]
            max_match_size = (size - concat_ranges(0, lengths)) * (
                denom + numer
            ) // numer - size
            unique_tokens, inverse, counts = np.unique(
                tokens, return_inverse=True, return_counts=True
            )
            # Tokens that repeat within this batch are known to be shared. Salt them so that a hot
            # key never lands in one partition, and emit one unsalted, null-id marker row for each.
            rows = {
                "token": tokens,
                "salt": pa.array(ids.astype(np.int32), mask=counts[inverse] == 1),
                "id": ids,
                "size": size.astype(np.int32),
                "reach": max_match_size.clip(0, np.iinfo(np.int32).max).astype(
                    np.int32
                ),
            }
            yield (batch := pa.record_batch(rows))
            repeated = unique_tokens[counts > 1]
            null_columns = (
                pa.nulls(len(repeated), column.type) for column in batch.columns[1:]
            )
            yield pa.record_batch([pa.array(repeated), *null_columns], batch.schema)

    postings = unique_texts.mapInArrow(
        emit_postings, "token bigint, salt int, id bigint, size int, reach int"
    )
    window = "OVER (PARTITION BY token, salt ORDER BY size)"
    is_shared_expr = (
        f"salt IS NOT NULL OR first(size) {window} IS NULL"
        f" OR {_size_filter_expr(f'lag(size) {window}', 'size', threshold)}"
        f" OR {_size_filter_expr('size', f'lead(size) {window}', threshold)}"
    )
    shared = postings.selectExpr("*", f"{is_shared_expr} AS shared").filter(
        "shared AND id IS NOT NULL"
    )
    return checkpoint_to_parquet(shared.drop("salt", "shared"))


def _size_filter_expr(size: str, other_size: str, threshold: Fraction) -> str:
    """Build a SQL predicate that a set is large enough to link with one of ``other_size``."""
    return f"{size} * {threshold.denominator}L >= {other_size} * {threshold.numerator}L"


def _assign_groups(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each candidate to one ``group`` as ``RESIDENT`` and to later groups as ``VISITOR``.

    A document that cannot match any set as large as its own gets no home group and only probes.
    This covers most short pages built around one common passage, so they are never compared with
    each other.
    """
    min_overlap = f"1 + size * {threshold.numerator}L DIV {threshold.denominator * _PREFIX_EXTENSION}"
    # The last required token bounds the size of a match, adjusted for the shared tokens before it.
    adjustment = f"ceil(({min_overlap} - 1) * {float(1 + 1 / threshold)}D)"
    max_match_size = f"get(sort_array(collect_list(reach), false), int({min_overlap} - 1)) + {adjustment}"
    postings_with_counts = lookup_join(
        postings,
        count_rows(postings, ["token"]),
        ["token"],
        "inner",
        hot_keys_in=postings,
    )
    home_groups = aggregate(
        postings_with_counts.repartition("id"),
        ["id", "size"],
        home=f"if({max_match_size} >= size, max(struct(row_count, ~token AS token)), NULL)",
        prefix="collect_list(struct(token, reach))",
    )
    home_groups = checkpoint_to_parquet(
        home_groups.filter(f"size(prefix) >= {min_overlap}")
    )
    probes = home_groups.selectExpr("id", "size", "home", "inline(prefix)")
    blocks = aggregate(
        probes.filter("home IS NOT NULL").withColumnRenamed("home", "host"),
        ["token", "host"],
        smallest="min(size)",
        largest="max(size)",
        furthest="max(reach)",
    )
    size_filters = [
        _size_filter_expr("size", "smallest", threshold),
        _size_filter_expr("largest", "size", threshold),
    ]
    candidates = lookup_join(probes, blocks, ["token"], "inner", hot_keys_in=postings)
    visitors = aggregate(
        candidates.filter(
            " AND ".join(["(home IS NULL OR host > home)", *size_filters])
        ),
        ["host", "id", "size"],
        shared="count(*)",
        early="bool_or(smallest <= reach AND size <= furthest)",
    ).filter(f"early AND shared >= {min_overlap}")
    residents = home_groups.filter("home IS NOT NULL")
    return residents.selectExpr(
        "home.token AS group", "id", "size", f"{RESIDENT} AS role"
    ).union(visitors.selectExpr("host.token", "id", "size", f"{VISITOR}"))


def _flag_core_members(
    assignments: DataFrame,
    texts: DataFrame,
    words: int,
    threshold: Fraction,
    capacity: int,
) -> DataFrame:
    """Flag the residents close to each large group's consensus set as ``CORE``.

    A resident qualifies if its Jaccard distance to the consensus is at most half the link distance.
    """
    residents = assignments.filter(f"role = {RESIDENT}").withColumnRenamed(
        "id", "doc_id"
    )
    group_stats = aggregate(
        residents, ["group"], load=f"sum({_ROW_COST_SQL})", rows="count(*)"
    )
    large_groups = checkpoint_to_parquet(
        group_stats.filter(f"load > {capacity:d} AND rows > {_CONSENSUS_SAMPLE_SIZE}")
    )
    if large_groups.isEmpty():
        return assignments

    def compute_consensus(sample: pa.Table) -> pa.Table:
        sets = compute_shingle_sets(sample["text"].combine_chunks(), words)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        centre = shingles[2 * counts > len(sets)].tobytes()
        return pa.table({"group": sample["group"][:1], "centre": [centre]})

    def is_core_member(shingles: np.ndarray, centre: pa.Scalar) -> bool:
        consensus = np.frombuffer(centre.as_py(), np.uint64)
        overlap = len(np.intersect1d(shingles, consensus, assume_unique=True))
        return 2 * overlap >= (1 + threshold) * (
            len(shingles) + len(consensus) - overlap
        )

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            core_mask = list(
                map(
                    is_core_member,
                    compute_shingle_sets(batch["text"], words),
                    batch["centre"],
                )
            )
            yield batch.select(["group", "doc_id"]).filter(core_mask)

    candidates = lookup_join(
        residents, large_groups, ["group"], "left_semi", hot_keys_in=residents
    )
    candidate_texts = checkpoint_to_parquet(
        join_annotations(
            texts, checkpoint_to_parquet(candidates["group", "doc_id"]), "inner"
        )
    )
    samples = top_n_rows(
        candidate_texts, ["doc_id"], _CONSENSUS_SAMPLE_SIZE, per=["group"]
    )
    centres = samples.groupBy("group").applyInArrow(
        compute_consensus, "group bigint, centre binary"
    )
    texts_with_centres = lookup_join(
        candidate_texts,
        checkpoint_to_parquet(centres),
        ["group"],
        hot_keys_in=candidate_texts,
    )
    core_members = texts_with_centres.mapInArrow(
        filter_core_members, "group bigint, doc_id bigint"
    )
    core_flags = core_members.selectExpr("group", "doc_id AS id", f"{CORE} AS core")
    flagged = assignments.join(core_flags, ["group", "id"], "left")
    return checkpoint_to_parquet(
        flagged.selectExpr("* EXCEPT (role, core)", "coalesce(core, role) AS role")
    )


def _find_tile_links(
    tile: pa.Table, words: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    index_rows, probe_rows = split_index_and_probe_rows(tile)
    if len(tile) < 2 or not len(index_rows) or not len(probe_rows):
        return
    shingle_sets = compute_shingle_sets(tile["text"].chunk(0), words)
    _, inverse, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    tokens = np.argsort(np.argsort(counts, kind="stable"))[inverse]
    token_sets = [
        np.sort(s) for s in np.split(tokens, np.cumsum(list(map(len, shingle_sets))))
    ]
    index = SkipIndex([token_sets[row] for row in index_rows], len(counts))
    # Similar sets tend to share their lowest hashes, so this sort key keeps them adjacent.
    probe_order = sorted(
        probe_rows.tolist(), key=lambda row: shingle_sets[row][:4].tolist()
    )
    for row, matches in find_similar_sets(
        index, ((row, token_sets[row]) for row in probe_order), threshold
    ):
        yield row, index_rows[matches]
