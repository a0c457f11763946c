"""Cluster free-text invoice descriptions into service types."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, desc, explode, transform, when

from billwright.functions.text import is_present, contains_any_ignore_case, word_stems
from billwright.operators.aggregates import aggregate, count_rows, first_per_key
from billwright.operators.graph import connected_components
from billwright.operators.joins import lookup_join
from billwright.operators.ordering import with_row_number
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.scratch import checkpoint, checkpoint_to_parquet

# Minimum cosine similarity for linking a wording to a more frequent one. The lower threshold
# applies when the wording only adds terms to the more frequent one.
SAME_SERVICE_THRESHOLD = 0.6
DETAIL_MATCH_THRESHOLD = 0.4

# Similarities are rounded to this many decimals.
_DECIMALS = 6

# Approximate number of words on each side of a tile. Does not affect results.
_TILE_WORDS = 1 << 19

# Blocks that each hold at least this fraction of all words overlap heavily, so they are merged.
_HOT_BLOCK_FRACTION = 1 / 8

# Terms found in more than this fraction of a tile's candidates use dense matrix multiplication.
_DENSE_TERM_FRACTION = 1 / 32
_COSINE_BATCH_SIZE = 1 << 21


def cluster_service_descriptions(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster descriptions by service type to find wording that the review phrases miss.

    Each wording, however rare, is linked to the most similar of the more frequent wordings that
    meet the similarity threshold. A wording with no such match becomes a cluster representative.

    Returns one row per distinct description, with its ``service`` (the representative's most
    common spelling) and its ``similarity`` to that representative. ``needs_review`` flags
    descriptions that contain a review phrase. ``missed_by_review`` flags those that do not,
    although most invoices in their cluster do.
    """
    invoices = Inputs(spark, source)["invoices"].filter(is_present("description"))
    # A wording is a sequence of word stems. Hash it to get a fixed-size key.
    descriptions = checkpoint(
        count_rows(invoices, ["description"], "invoice_count")
        .selectExpr("*", f"{word_stems('description')} AS terms")
        .selectExpr(
            "* EXCEPT (terms)",
            "unhex(sha2(array_join(terms, ' '), 256)) AS wording",
            f"{contains_any_ignore_case('description', *settings.review_phrases)} AS needs_review",
        )
    )
    wordings = aggregate(
        descriptions,
        ["wording"],
        uses="sum(invoice_count)",
        reviewed="sum(if(needs_review, invoice_count, 0))",
        spelling="min_by(description, struct(-invoice_count, description))",
    )
    assigned = checkpoint(_assign_services(wordings))
    service_stats = aggregate(
        assigned,
        ["service"],
        service_invoice_count="sum(uses)",
        mostly_reviewed="2 * sum(reviewed) > sum(uses)",
    )
    with_stats = lookup_join(assigned, service_stats, ["service"], hot_keys_in=assigned)
    return lookup_join(
        descriptions, with_stats, ["wording"], hot_keys_in=descriptions
    ).selectExpr(
        "description",
        "invoice_count",
        "service",
        "service_invoice_count",
        "similarity",
        "needs_review",
        "mostly_reviewed AND NOT needs_review AS missed_by_review",
    )


def _assign_services(wordings: DataFrame) -> DataFrame:
    ranked = with_row_number(wordings, [desc("uses"), "spelling"])
    ranked = checkpoint_to_parquet(
        ranked.selectExpr("*", f"{word_stems('spelling')} AS terms")
    )
    shared = checkpoint_to_parquet(_find_shared_terms(ranked))
    tiles = _tiles(_merge_hot_blocks(checkpoint_to_parquet(_blocks(shared)), shared))
    tile_matches = tiles.groupBy("block", "asking", "offered").applyInArrow(
        _find_best_matches, "position bigint, other bigint, similarity double"
    )
    best_matches = first_per_key(tile_matches, ["position"], ["-similarity", "other"])
    # Links always point to a lower position, so a component's minimum is its representative.
    clusters = connected_components(best_matches.select("position", "other")).toDF(
        "position", "leader"
    )
    clustered = ranked.join(clusters, "position", "left").selectExpr(
        "*", "nvl(leader, position) AS other"
    )
    return _with_cosine_similarity(clustered, ranked).selectExpr(
        "wording", "uses", "reviewed", "other_spelling AS service", "similarity"
    )


def _find_shared_terms(ranked: DataFrame) -> DataFrame:
    """Return each wording's ``length`` and the ``words`` it shares with others, rarest first.

    A word's ``share`` is its squared weight (see :func:`_with_cosine_similarity`) divided by the
    wording's squared norm.
    """
    squared_norm = "aggregate(transform(terms, (term, place) -> 1D / (place + 1)), 0D, (a, b) -> a + b)"
    terms = ranked.selectExpr(
        "*", "size(terms) AS length", f"{squared_norm} AS total"
    ).selectExpr("position", "length", "total", "posexplode(terms) AS (place, term)")
    shared_terms = count_rows(terms, ["term"], "holders").filter("holders > 1")
    term_struct = "struct(holders, term, 1D / (place + 1) / total AS share)"
    return aggregate(
        lookup_join(terms, shared_terms, ["term"], "inner", hot_keys_in=terms),
        ["position", "length"],
        words=f"sort_array(collect_list({term_struct}))",
    )


def _blocks(wordings: DataFrame) -> DataFrame:
    """Assign blocking keys (``blocks``) to wordings, as queries (``asks``) and as candidates.

    Uses prefix filtering: two similar wordings share the block of their rarest common term. Their
    cosine is bounded by the norm of either suffix starting at that term, so frequent terms with
    too little combined weight need no block. A candidate whose terms are a subset of the query's
    always shares its own rarest term.
    """

    def prefix_length_expr(threshold: float) -> str:
        suffix_share = "seen.rest + word.share"
        meets_threshold = f"sqrt({suffix_share}) >= {threshold - 10**-_DECIMALS}D"
        merge_expr = f"(seen, word) -> struct({suffix_share} AS rest, seen.n + int({meets_threshold}) AS n)"
        return f"aggregate(reverse(words), struct(0D AS rest, 0 AS n), {merge_expr}).n"

    def with_blocking_keys(
        df: DataFrame, is_query: bool, subset_terms: str
    ) -> DataFrame:
        blocks = f"slice(words.term, 1, rare) || transform({subset_terms}, term -> '^' || term)"
        return df.selectExpr(
            "*", f"{prefix_length_expr(SAME_SERVICE_THRESHOLD)} AS rare"
        ).selectExpr(
            "position",
            "length",
            "words.term AS terms",
            "words.share AS shares",
            "size(words) AS word_count",
            f"{is_query} AS asks",
            f"{blocks} AS blocks",
        )

    # Deduplicate candidates that differ only in unshared terms: they always tie, and ties go to
    # the lowest position.
    deduplicated = aggregate(wordings, ["length", "words"], position="min(position)")
    candidates = with_blocking_keys(
        deduplicated, False, "slice(words.term, 1, int(size(words) = length))"
    )
    extra_terms = f"slice(words.term, rare + 1, {prefix_length_expr(DETAIL_MATCH_THRESHOLD)} - rare)"
    return with_blocking_keys(wordings, True, extra_terms).unionByName(candidates)


def _merge_hot_blocks(wordings: DataFrame, shared: DataFrame) -> DataFrame:
    """Explode wordings to one row per ``block``, merging all hot blocks into one.

    Otherwise, long wordings over a small vocabulary would be compared again for nearly every term.
    """
    (total_words,) = shared.selectExpr("nvl(sum(size(words)), 0)").first()
    exploded = wordings.selectExpr("word_count", "explode(blocks) AS block")
    sizes = aggregate(exploded, ["block"], words_a_side="sum(word_count) / 2")
    hot_blocks = sizes.filter(f"words_a_side >= {total_words * _HOT_BLOCK_FRACTION}D")
    hot_keys = [row.block for row in hot_blocks.collect()]
    merged = transform(
        "blocks", lambda block: when(block.isin(hot_keys), "*").otherwise(block)
    )
    return wordings.withColumn("block", explode(array_distinct(merged))).drop("blocks")


def _tiles(blocks: DataFrame) -> DataFrame:
    """Split blocks into tiles, one per pair of query (``asking``) and candidate (``offered``) slices."""
    slice_count_expr = (
        f"int(ceil(sum(if({{}}, word_count, 0)) / {_TILE_WORDS:d}))".format
    )
    sizes = aggregate(
        blocks,
        ["block"],
        asking_slices=slice_count_expr("asks"),
        offered_slices=slice_count_expr("NOT asks"),
        has_pairs="min(if(asks, NULL, position)) < max(if(asks, position, NULL))",
    )
    with_sizes = lookup_join(
        blocks, sizes.filter("has_pairs"), ["block"], "inner", hot_keys_in=blocks
    )
    return with_sizes.selectExpr(
        *blocks.columns,
        "pmod(hash(position), if(asks, asking_slices, offered_slices)) AS own",
        "explode(sequence(0, if(asks, offered_slices, asking_slices) - 1)) AS across",
    ).selectExpr(
        *blocks.columns,
        "if(asks, own, across) AS asking",
        "if(asks, across, own) AS offered",
    )


def _find_best_matches(tile: pa.Table) -> pa.Table:
    """Return each query's best match (``other``) among lower-position candidates, if any."""
    tile = tile.sort_by("position").combine_chunks()
    positions, lengths, is_query = (
        tile[name].to_numpy() for name in ("position", "length", "asks")
    )
    candidate_positions = positions[~is_query]
    candidate_lengths = lengths[~is_query]
    term_index = _TileTermIndex(tile)
    tolerance = 2 * 10**-_DECIMALS

    best_match = np.zeros(len(tile), np.int64)
    similarity = np.zeros(len(tile))
    for row, cosines in term_index.cosines(
        np.where(is_query, np.searchsorted(candidate_positions, positions), 0)
    ):
        max_cosine = cosines.max()
        cutoff = (
            max_cosine
            if max_cosine >= SAME_SERVICE_THRESHOLD
            else DETAIL_MATCH_THRESHOLD
        )
        shortlist = np.flatnonzero(cosines >= cutoff - tolerance)
        if not len(shortlist):
            continue
        scores = cosines[shortlist].round(_DECIMALS)
        if max_cosine < SAME_SERVICE_THRESHOLD:
            is_subset = (
                term_index.shared_counts(row, shortlist) == candidate_lengths[shortlist]
            )
            scores[
                scores
                < np.where(is_subset, DETAIL_MATCH_THRESHOLD, SAME_SERVICE_THRESHOLD)
            ] = 0
        best_match[row], similarity[row] = (
            candidate_positions[shortlist[scores.argmax()]],
            scores.max(),
        )
    matches = {
        "position": positions.astype(np.int64),
        "other": best_match,
        "similarity": similarity,
    }
    return pa.table(matches).filter(similarity > 0)


class _TileTermIndex:
    """Term index for a tile. Frequent candidate terms use a dense matrix, others posting lists."""

    def __init__(self, tile: pa.Table):
        word_counts = tile["word_count"].to_numpy()
        is_candidate = ~tile["asks"].to_numpy()
        self._starts = [0, *np.cumsum(word_counts).tolist()]
        self._terms = np.asarray(
            tile["terms"].chunk(0).flatten().dictionary_encode().indices
        )
        self._weights = np.sqrt(np.asarray(tile["shares"].chunk(0).flatten()))

        is_candidate_term = np.repeat(is_candidate, word_counts)
        order = np.argsort(self._terms[is_candidate_term], kind="stable")
        terms = self._terms[is_candidate_term][order]
        self._holders = np.arange(is_candidate.sum()).repeat(word_counts[is_candidate])[
            order
        ]
        self._held = self._weights[is_candidate_term][order]
        self._borders = np.searchsorted(
            terms, np.arange(self._terms.max() + 2)
        ).tolist()

        doc_freqs = np.diff(self._borders)
        self._common = doc_freqs > _DENSE_TERM_FRACTION * is_candidate.sum()
        self._listed = ~self._common & (doc_freqs > 0)
        self._line = np.cumsum(self._common) - 1
        self._matrix = np.zeros((self._common.sum(), is_candidate.sum()))
        is_dense = self._common[terms]
        self._matrix[self._line[terms[is_dense]], self._holders[is_dense]] = self._held[
            is_dense
        ]

    def cosines(self, limits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query row and its cosine similarity to the first ``limits[row]`` candidates."""
        query_rows = np.flatnonzero(limits).tolist()
        batch_size = _COSINE_BATCH_SIZE // max(1, *self._matrix.shape) + 1
        for batch in (
            query_rows[start : start + batch_size]
            for start in range(0, len(query_rows), batch_size)
        ):
            vectors = np.zeros((len(batch), len(self._matrix)))
            for row, vector in zip(batch, vectors):
                terms, weights = self._words_of(row, self._common)
                vector[self._line[terms]] = weights
            for row, cosines in zip(
                batch, vectors @ self._matrix[:, : limits[batch].max()]
            ):
                for term, weight in zip(*self._words_of(row, self._listed)):
                    span = self._span(term, limits[row])
                    cosines[self._holders[span]] += weight * self._held[span]
                yield row, cosines[: limits[row]]

    def shared_counts(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Count the terms ``row`` shares with each candidate. ``candidates`` must be sorted."""
        counts = np.zeros(candidates[-1] + 1, np.int64)
        for term in self._words_of(row, self._listed)[0]:
            counts[self._holders[self._span(term, len(counts))]] += 1
        matrix_rows = self._line[self._words_of(row, self._common)[0]]
        return counts[candidates] + np.count_nonzero(
            self._matrix[np.ix_(matrix_rows, candidates)], axis=0
        )

    def _words_of(
        self, row: int, term_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self._starts[row], self._starts[row + 1])
        selected = term_mask[self._terms[row_slice]]
        return self._terms[row_slice][selected], self._weights[row_slice][selected]

    def _span(self, term: int, limit: int) -> slice:
        start = self._borders[term]
        end = self._borders[term + 1]
        return slice(start, start + self._holders[start:end].searchsorted(limit))


def _with_cosine_similarity(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add the cosine ``similarity`` between each wording and the one referenced by ``other``.

    The n-th term has weight 1 / sqrt(n), since leading terms name the service and later ones add
    detail.
    """

    def dot_product_expr(left: str, right: str) -> str:
        weight = (
            f"nvl(try_divide(1, sqrt((place + 1) * array_position({right}, term))), 0)"
        )
        return f"aggregate(transform({left}, (term, place) -> {weight}), 0D, (a, b) -> a + b)"

    norm_product = f"sqrt({dot_product_expr('terms', 'terms')} * {dot_product_expr('other_terms', 'other_terms')})"
    cosine = f"round(try_divide({dot_product_expr('terms', 'other_terms')}, {norm_product}), {_DECIMALS})"
    other_wordings = ranked.selectExpr(
        "position AS other", "terms AS other_terms", "spelling AS other_spelling"
    )
    return lookup_join(
        pairs, other_wordings, ["other"], "inner", hot_keys_in=pairs
    ).selectExpr("*", f"if(other = position, 1D, {cosine}) AS similarity")
