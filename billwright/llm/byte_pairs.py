"""Byte-level BPE: encode text to token ids with byte offsets, and decode ids back to bytes."""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, when, zip_with

from billwright.llm.arrays import (
    binaries,
    apply_in_slices,
    lists,
    sizes_to_offsets,
    get_binary_buffers,
    to_struct_array,
)
from billwright.llm.corpus import sanitize_text
from billwright.llm.pieces import PieceCache
from billwright.llm.pretokenizer import Pretokenizer

_ENCODED_SCHEMA = "ids array<int>, offsets array<int>"
_NO_RANK = 1 << 62

# For pieces up to this many bytes, a linear scan for the best pair is faster than a heap.
_SHORT_PIECE_BYTES = 64


class BytePairCodec:
    """A BPE encoder and decoder in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self._ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> BytePairCodec:
        """Load a vocabulary with one base64 token and rank per line. Only the driver reads it."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as a struct of token ``ids`` and their starting UTF-8 byte ``offsets``.

        There are no special tokens. On ties, the leftmost pair merges first. Texts and pieces
        are never truncated, and null or empty text produces no tokens.
        """
        return apply_in_slices(self._encoder(), sanitize_text(text), _ENCODED_SCHEMA)

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to bytes. Null arrays, null ids and unknown ids yield no bytes."""
        return apply_in_slices(self._decoder(), ids.cast("array<int>"), "binary")

    def encode_and_decode(self, text: Column | str = "text") -> Column:
        """Return the :meth:`encode` struct plus a ``decoded`` field with the :meth:`decode` output.

        This uses one Python worker per task, whereas chaining the two methods would use two.
        """
        encode, decode = self._encoder(), self._decoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            ids, offsets = encode(texts).flatten()
            return to_struct_array(ids=ids, offsets=offsets, decoded=decode(ids))

        return apply_in_slices(
            round_trip, sanitize_text(text), f"{_ENCODED_SCHEMA}, decoded binary"
        )

    def decode_between(self, encoded: Column, start: Column, end: Column) -> Column:
        """Decode the tokens of an :meth:`encode` result for which ``start <= offset < end``."""
        offsets = encoded["offsets"]
        ids_in_range = zip_with(
            encoded["ids"],
            offsets,
            lambda token, offset: when((start <= offset) & (offset < end), token),
        )
        return self.decode(array_compact(ids_in_range))

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        ranks, pretokenizer = self._ranks, Pretokenizer()
        token_sizes = pc.binary_length(self._tokens()).to_numpy()
        cache = PieceCache(
            lambda pieces: [_pack_ids(merge_pairs(piece, ranks)) for piece in pieces]
        )

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids, row_offsets = cache.ids(pretokenizer.split(texts))
            byte_offsets = sizes_to_offsets(token_sizes[ids])
            relative_offsets = byte_offsets[:-1] - np.repeat(
                byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
            )
            return to_struct_array(
                ids=lists(ids, row_offsets),
                offsets=lists(relative_offsets.astype("i4"), row_offsets),
            )

        return encode_texts

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        tokens = self._tokens()

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
            data, byte_offsets = get_binary_buffers(
                tokens.take(np.minimum(flat_ids, len(tokens) - 1))
            )
            row_offsets = sizes_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            return binaries(data, byte_offsets[row_offsets])

        return decode_ids

    def _tokens(self) -> pa.Array:
        """Return the token bytes indexed by id, with a trailing empty entry."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 2)],
            pa.large_binary(),
        )


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece as token ids by repeatedly merging the lowest-ranked adjacent pair."""
    if piece in ranks:
        return [ranks[piece]]
    merge = (
        _merge_by_linear_scan if len(piece) <= _SHORT_PIECE_BYTES else _merge_by_heap
    )
    boundaries = merge(piece, ranks)
    return [ranks[piece[start:end]] for start, end in zip(boundaries, boundaries[1:])]


def _merge_by_linear_scan(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    get_rank = ranks.get
    boundaries = list(range(len(piece) + 1))
    pair_ranks = [
        get_rank(piece[start : start + 2], _NO_RANK) for start in boundaries[:-2]
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_RANK:
        i = pair_ranks.index(min_rank)
        del pair_ranks[i], boundaries[i + 1]
        if i:
            pair_ranks[i - 1] = get_rank(
                piece[boundaries[i - 1] : boundaries[i + 1]], _NO_RANK
            )
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank(piece[boundaries[i] : boundaries[i + 2]], _NO_RANK)
    return boundaries


def _merge_by_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    size = len(piece)
    next_start = dict(enumerate(range(1, size + 1)))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        end = next_start.get(next_start.get(start))
        if end and (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if next_start.get(next_start.get(start)) == end:
            del next_start[next_start[start]]
            next_start[start], prev_start[end] = end, start
            push_pair(prev_start[start])
            push_pair(start)
    return [*next_start, size]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)
