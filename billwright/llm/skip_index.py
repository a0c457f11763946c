"""Jaccard similarity join within one tile, using relations between sets to skip work.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set
Relations in Exact Set Similarity Join" (2017). Sets are ascending arrays of small integers,
rarest token first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from billwright.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)

# Candidate filters are relaxed by this much for floating-point error. Verification is exact.
_TOLERANCE = 1e-9


class SkipIndex:
    """An inverted index with posting lists blocked by set size, then sorted by token position."""

    def __init__(self, sets: Sequence[np.ndarray], vocab_size: int):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._offsets = sizes_to_offsets(self.sizes)
        self._tokens = np.concatenate(sets)
        self._span = int(self.sizes.max()) + 2
        self._marks = np.zeros(vocab_size, bool)

        set_ids = parent_row_indices(self.sizes)
        positions = concat_ranges(0, self.sizes)
        block_keys = self._tokens * self._span + self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = run_start_mask(block_keys[order])
        self._holders = set_ids[order]
        self._list_starts = sizes_to_offsets(
            np.bincount(self._tokens, minlength=vocab_size)
        )
        self._blocks = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entries = (np.cumsum(is_block_start) - 1) * self._span + positions[order]

    def candidates(self, tokens: np.ndarray, threshold: float) -> np.ndarray:
        """Return the ids of sets that pass the prefix, length and position filters for ``tokens``.

        Blocks whose set size is out of range are skipped entirely. Within a block, once an entry's
        token position is too late to reach the required overlap, all later entries are skipped too.
        """
        size = len(tokens)
        threshold = threshold - _TOLERANCE
        overlap_ratio = threshold / (1 + threshold)
        prefix_keys = tokens[: size - int(np.ceil(threshold * size)) + 1] * self._span
        min_size = min(int(np.ceil(threshold * size)), self._span - 1)
        max_sizes = (size - np.arange(len(prefix_keys))) / overlap_ratio - size
        max_sizes = np.minimum(max_sizes, self._span - 1).astype(np.int64)
        start_blocks = np.searchsorted(self._blocks, prefix_keys + min_size)
        end_blocks = np.searchsorted(self._blocks, prefix_keys + max_sizes, "right")
        blocks = concat_ranges(start_blocks, np.maximum(end_blocks - start_blocks, 0))

        sizes = self._blocks[blocks] % self._span
        starts = self._block_starts[blocks]
        max_positions = sizes - np.ceil(overlap_ratio * (size + sizes)).astype(np.int64)
        ends = np.searchsorted(
            self._entries, blocks * self._span + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._holders[concat_ranges(starts, (ends - starts).clip(0))])
        )

    def overlaps(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count the overlap of ``tokens`` with each given set by scanning those sets."""
        self._marks[tokens] = True
        is_shared = self._marks[
            self._tokens[concat_ranges(self._offsets[set_ids], self.sizes[set_ids])]
        ]
        self._marks[tokens] = False
        return row_sums(is_shared, sizes_to_offsets(self.sizes[set_ids]))

    def holdings(self, tokens: np.ndarray) -> np.ndarray:
        """Count the overlap of a few tokens with every set by scanning their posting lists."""
        starts = self._list_starts[tokens]
        postings = concat_ranges(starts, self._list_starts[tokens + 1] - starts)
        return np.bincount(self._holders[postings], minlength=len(self.sizes))


class _SetDelta(NamedTuple):
    """A set encoded as a delta from the first probe in its group."""

    row: int
    added: np.ndarray
    removed: np.ndarray
    distance: float


def find_similar_sets(
    index: SkipIndex, probes: Iterable[tuple[int, np.ndarray]], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's row number and the indexed sets that meet the similarity threshold.

    Only the first probe in a group of highly similar probes queries the index. Jaccard distance is
    a metric, so lowering the threshold by the group's radius covers the whole group. Overlaps for
    the other probes are derived from the first probe's, using the posting lists of the few tokens
    that differ.
    """
    for pivot, group in _group_similar_probes(probes, float(threshold) / 3):
        radius = max(delta.distance for delta in group)
        candidate_ids = index.candidates(pivot, float(threshold) - radius)
        pivot_overlaps = index.overlaps(pivot, candidate_ids)
        size_sums = index.sizes[candidate_ids] + len(pivot)
        for row, added, removed, distance in group:
            overlaps = pivot_overlaps
            if distance:
                overlaps = (
                    pivot_overlaps
                    + (index.holdings(added) - index.holdings(removed))[candidate_ids]
                )
            union_sizes = size_sums + (len(added) - len(removed)) - overlaps
            yield row, candidate_ids[
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            ]


def _group_similar_probes(
    probes: Iterable[tuple[int, np.ndarray]], max_distance: float
) -> Iterator[tuple[np.ndarray, list[_SetDelta]]]:
    """Group consecutive probes within Jaccard distance ``max_distance`` of the group's first."""
    pivot, group = None, []
    for row, tokens in probes:
        if group:
            added = _sorted_set_difference(tokens, pivot)
            removed = _sorted_set_difference(pivot, tokens)
            distance = (len(added) + len(removed)) / (len(pivot) + len(added))
            if distance <= max_distance:
                group.append(_SetDelta(row, added, removed, distance))
                continue
            yield pivot, group
        pivot = tokens
        group = [_SetDelta(row, tokens[:0], tokens[:0], 0.0)]
    if group:
        yield pivot, group


def _sorted_set_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[right.take(right.searchsorted(left), mode="clip") != left]
