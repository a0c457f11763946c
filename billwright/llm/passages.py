"""Passage-level deduplication: remove long passages that appear in an earlier document.

The set of duplicate passages grows with the corpus, so it cannot fit in a single automaton, and
scanning every document against every shard would be quadratic in corpus size. Shards are therefore
keyed by anchor. A window's anchor is its minimizer, the minimum hash of the shorter word n-grams
inside it, so identical windows share an anchor and adjacent windows usually do. Each document is
split into segments of consecutive windows with the same anchor, and a segment can only match within
its anchor's shard. In each shard:

1. windows that occur in multiple documents are confirmed and merged into passages;
2. the passages are compiled into an Aho-Corasick automaton;
3. the segments are scanned to locate every occurrence and each passage's first document.

A segment shared by many documents is scanned only once. An anchor in a very common phrase causes
skew, with one segment per distinct context, so its windows are re-keyed by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billwright.llm.arrays import (
    SLICE_SIZE,
    binaries,
    lists,
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    get_binary_buffers,
    row_sums,
    run_start_mask,
    slice_batches,
    to_struct_array,
)
from billwright.llm.corpus import select_document_texts, join_annotations
from billwright.llm.words import (
    TokenizedTexts,
    sliding_reduce,
    rolling_hashes,
    hash_sequences,
)
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join
from billwright.storage.scratch import checkpoint_to_parquet

_SEGMENT_KEY = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = "anchor bigint, digest bigint, doc_id bigint, start int, words int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"

# The automaton searches a node's children linearly. Encoding each word as two characters, with
# the first limited to this many values, keeps those searches short.
_PREFIX_CHARS = 64


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 250_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched
    against the original input. Returns one row per document with ``doc_id``, the remaining
    ``text``, ``n_words``, ``n_removed`` and the ``removed`` spans as 0-based, end-exclusive word
    offsets. A removed word's trailing whitespace is also removed; other whitespace is preserved.

    Texts are never truncated, and null text is treated as empty. Repeats within a single document
    are kept. Ids are handled by :func:`.corpus.deduplicate_by_id`, other columns are ignored, and
    empty input gives empty output. ``shard_words`` bounds task memory and never affects results.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_document_texts(docs)
    occurrences_df = _filter_shared_anchors(
        texts.mapInArrow(partial(_extract_segments, window), _OCCURRENCE_SCHEMA)
    )
    occurrences_df = _split_skewed_anchors(
        texts, occurrences_df, window, shard_words // 2
    )
    matches_df = (
        _sharded_stretches(texts, occurrences_df, shard_words)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_duplicate_spans(shard, window),
            "anchor bigint, digest bigint, skip int, length int, first_doc bigint",
        )
    )
    segment_matches_df = aggregate(
        matches_df, _SEGMENT_KEY, found="collect_list(struct(skip, length, first_doc))"
    )
    duplicates_df = (
        lookup_join(
            occurrences_df,
            segment_matches_df,
            _SEGMENT_KEY,
            "inner",
            hot_keys_in=occurrences_df,
        )
        .selectExpr("doc_id", "start", "inline(found)")
        .filter("first_doc < doc_id")
    )
    span_expr = "struct(start + skip AS start, start + skip + length AS end)"
    spans_df = checkpoint_to_parquet(
        aggregate(duplicates_df, ["doc_id"], spans=f"collect_list({span_expr})")
    )
    return join_annotations(texts, spans_df, "left").mapInArrow(
        _remove_spans,
        f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}",
    )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every segment occurrence, with its ``start`` offset and its length in ``words``."""
    ngram_size = max(window // 3, 1)
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        window_starts, counts = words.runs(window)
        anchors = sliding_reduce(
            rolling_hashes(hashes, ngram_size), window - ngram_size + 1, np.minimum
        )[window_starts]
        doc_idx = parent_row_indices(counts)
        segment_starts = np.flatnonzero(
            run_start_mask(anchors) | run_start_mask(doc_idx)
        )
        sizes = np.diff(segment_starts, append=len(window_starts))
        yield _build_occurrence_batch(
            anchors[segment_starts],
            hash_sequences(rolling_hashes(hashes, window)[window_starts], sizes),
            batch["doc_id"].take(doc_idx[segment_starts]),
            window_starts[segment_starts] - words.offsets[doc_idx[segment_starts]],
            sizes + window - 1,
        )


def _extract_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an occurrence for each window in ``starts``, using its own hash as the anchor."""
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts.of(batch["text"])
        starts = np.asarray(batch["starts"].flatten())
        doc_idx = parent_row_indices(np.asarray(batch["starts"].value_lengths()))
        hashes = rolling_hashes(words.hashes(), window)[words.offsets[doc_idx] + starts]
        yield _build_occurrence_batch(
            hashes,
            hashes,
            batch["doc_id"].take(doc_idx),
            starts,
            np.full(len(hashes), window),
        )


def _build_occurrence_batch(
    anchors: np.ndarray,
    digests: np.ndarray,
    ids: pa.Array,
    starts: np.ndarray,
    words: np.ndarray,
) -> pa.RecordBatch:
    key_cols = {"anchor": anchors.view(np.int64), "digest": digests.view(np.int64)}
    span_cols = {"start": starts.astype(np.int32), "words": words.astype(np.int32)}
    return pa.record_batch({**key_cols, "doc_id": ids, **span_cols})


def _filter_shared_anchors(places: DataFrame) -> DataFrame:
    """Keep only occurrences whose anchor appears in multiple documents."""
    places = checkpoint_to_parquet(places)
    shared_anchors_df = aggregate(
        places, ["anchor"], recurs="min(doc_id) < max(doc_id)"
    ).filter("recurs")
    return checkpoint_to_parquet(
        lookup_join(
            places, shared_anchors_df, ["anchor"], "left_semi", hot_keys_in=places
        )
    )


def _split_skewed_anchors(
    texts: DataFrame, places: DataFrame, window: int, max_words: int
) -> DataFrame:
    """Split occurrences into windows where an anchor's distinct segments exceed ``max_words``."""
    anchor_sizes_df = aggregate(
        places.select(*_SEGMENT_KEY, "words").distinct(), ["anchor"], load="sum(words)"
    )
    skewed_df = checkpoint_to_parquet(anchor_sizes_df.filter(f"load > {max_words:d}"))
    if skewed_df.isEmpty():
        return places
    flagged_df = lookup_join(places, skewed_df, ["anchor"], hot_keys_in=places)
    starts_expr = f"flatten(collect_list(sequence(start, start + words - {window:d})))"
    starts_df = checkpoint_to_parquet(
        aggregate(flagged_df.filter("load IS NOT NULL"), ["doc_id"], starts=starts_expr)
    )
    windows_df = join_annotations(texts, starts_df, "inner").mapInArrow(
        partial(_extract_windows, window), _OCCURRENCE_SCHEMA
    )
    return checkpoint_to_parquet(
        flagged_df.filter("load IS NULL")
        .drop("load")
        .union(_filter_shared_anchors(windows_df))
    )


def _sharded_stretches(
    texts: DataFrame, places: DataFrame, shard_words: int
) -> DataFrame:
    """Return each distinct segment's text, ``shard``, and minimum and maximum document id."""
    segments_df = aggregate(
        places,
        [*_SEGMENT_KEY, "words"],
        at="min(struct(doc_id, start))",
        last="max(doc_id)",
    ).select("*", "at.*")
    segments_expr = "collect_list(struct(anchor, digest, start, words, last))"
    doc_segments_df = checkpoint_to_parquet(
        aggregate(segments_df, ["doc_id"], load="sum(words)", wishes=segments_expr)
    )
    num_shards = (
        doc_segments_df.selectExpr("sum(load)").first()[0] or 0
    ) // shard_words + 1

    def extract_segment_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_SIZE // 4):
            data, starts, ends, offsets = _find_word_boundaries(batch["text"])
            segments = pa.RecordBatch.from_struct_array(batch["wishes"].flatten())
            doc_idx = parent_row_indices(np.asarray(batch["wishes"].value_lengths()))
            first_word = offsets[doc_idx] + np.asarray(segments["start"])
            sizes = (
                ends[first_word + np.asarray(segments["words"]) - 1]
                - starts[first_word]
            )
            segment_texts = binaries(
                data[concat_ranges(starts[first_word], sizes)], sizes_to_offsets(sizes)
            )
            yield pa.record_batch(
                {
                    "shard": np.asarray(segments["anchor"]) % num_shards,
                    **{name: segments[name] for name in (*_SEGMENT_KEY, "last")},
                    "first": batch["doc_id"].take(doc_idx),
                    "text": segment_texts.view(pa.string()),
                }
            )

    schema = "shard bigint, anchor bigint, digest bigint, last bigint, first bigint, text string"
    return join_annotations(texts, doc_segments_df, "inner").mapInArrow(
        extract_segment_texts, schema
    )


def _find_duplicate_spans(shard: pa.Table, window: int) -> pa.Table:
    """Find spans in a shard's segments that duplicate a passage from an earlier document."""
    words = TokenizedTexts.of(shard["text"].combine_chunks())
    min_doc_ids = shard["first"].to_numpy()
    max_doc_ids = shard["last"].to_numpy()
    suffix, prefix = np.divmod(words.codes, _PREFIX_CHARS)
    char_pairs = np.stack([prefix, suffix + _PREFIX_CHARS], axis=1) + 1
    encoded_text = str(char_pairs.astype("<u4"), "utf-32-le", "surrogatepass")

    starts, lengths = _confirm_passages(words, min_doc_ids, max_doc_ids, window)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
        automaton.add_word(encoded_text[2 * start : 2 * (start + length)], i)
    automaton.make_automaton()
    hits = list(automaton.iter(encoded_text)) if len(starts) else []
    ends, passage_idx = np.array(hits, np.int64).reshape(-1, 2).T

    segment_idx = np.searchsorted(words.offsets, ends // 2, "right") - 1
    match_offsets = ends // 2 + 1 - lengths[passage_idx] - words.offsets[segment_idx]
    # The segments were concatenated for the scan, so drop matches that start in an earlier one.
    segment_idx, passage_idx, match_offsets = (
        values[match_offsets >= 0]
        for values in (segment_idx, passage_idx, match_offsets)
    )
    first_doc = _min_by_group(passage_idx, min_doc_ids[segment_idx], len(starts))[
        passage_idx
    ]
    matches = {
        **{name: shard[name].take(segment_idx) for name in _SEGMENT_KEY},
        "skip": match_offsets.astype(np.int32),
        "length": lengths[passage_idx].astype(np.int32),
        "first_doc": first_doc,
    }
    return pa.table(matches).filter(first_doc < max_doc_ids[segment_idx])


def _confirm_passages(
    words: TokenizedTexts, min_doc_ids: np.ndarray, max_doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative start offset and the length of each duplicate passage.

    A passage is a maximal run of duplicate windows that always occur together. Every occurrence of
    a duplicate window lies within its full passage, so matching the passages finds every window.
    """
    starts, counts = words.runs(window)
    segment_idx = parent_row_indices(counts)
    hashes = rolling_hashes(words.hashes(), window)[starts]
    _, window_ids, window_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    last_doc = ~_min_by_group(window_ids, ~max_doc_ids[segment_idx], len(window_counts))
    is_duplicate = (
        _min_by_group(window_ids, min_doc_ids[segment_idx], len(window_counts))
        < last_doc
    )

    next_idx = np.flatnonzero(~run_start_mask(segment_idx))
    prev_ids = window_ids[next_idx - 1]
    next_ids = window_ids[next_idx]
    _, pair_ids, pair_counts = np.unique(
        prev_ids * len(window_counts) + next_ids,
        return_inverse=True,
        return_counts=True,
    )
    is_run_start = np.ones(len(starts), bool)
    is_run_start[next_idx] = pair_counts[pair_ids] < np.maximum(
        window_counts[prev_ids], window_counts[next_ids]
    )

    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    unique_ids, first_idx = np.unique(window_ids[run_starts], return_index=True)
    confirmed = first_idx[is_duplicate[unique_ids]]
    return starts[run_starts[confirmed]], lengths[confirmed]


def _min_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    minimums = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _find_word_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes, word starts, word ends (after trailing whitespace) and word offsets."""
    data, offsets = get_binary_buffers(texts)
    is_whitespace = (data == ord(" ")) | ((ord("\t") <= data) & (data <= ord("\r")))
    after_boundary = np.append(True, is_whitespace)
    after_boundary[offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] & ~is_whitespace)
    word_offsets = starts.searchsorted(offsets)
    text_ends = np.repeat(offsets[1:], np.diff(word_offsets))
    return (
        data,
        starts,
        np.minimum(np.append(starts, len(data))[1:], text_ends),
        word_offsets,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        data, starts, ends, offsets = _find_word_boundaries(batch["text"])
        spans = batch["spans"].flatten()
        base_offsets = np.repeat(
            offsets[:-1], np.asarray(batch["spans"].value_lengths().fill_null(0))
        )
        start_counts, end_counts = (
            np.bincount(np.asarray(endpoints) + base_offsets, minlength=len(starts) + 1)
            for endpoints in spans.flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

        doc_idx = parent_row_indices(np.diff(offsets))
        is_run_start = run_start_mask(is_removed) | run_start_mask(doc_idx)
        first_word, last_word = (
            np.flatnonzero(mask & is_removed)
            for mask in (is_run_start, np.roll(is_run_start, -1))
        )
        merged_spans = to_struct_array(
            start=(first_word - offsets[doc_idx[first_word]]).astype(np.int32),
            end=(last_word + 1 - offsets[doc_idx[last_word]]).astype(np.int32),
        )
        span_offsets = first_word.searchsorted(offsets)
        removed_sizes = ends[last_word] - starts[first_word]
        text = binaries(
            np.delete(data, concat_ranges(starts[first_word], removed_sizes)),
            get_binary_buffers(batch["text"])[1]
            - sizes_to_offsets(removed_sizes)[span_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text.view(pa.string()),
                "n_words": np.diff(offsets),
                "n_removed": row_sums(is_removed, offsets),
                "removed": lists(merged_spans, span_offsets),
            }
        )
