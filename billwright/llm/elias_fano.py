"""Elias-Fano encoding: sorted integers in about ``2 + log2(span / count)`` bits each."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<qqqB"
_BLOCK_BYTES = 64


@dataclass(frozen=True)
class EliasFano:
    """A compressed sequence of ``count`` sorted integers that supports random access.

    Each value is stored as an offset from ``first``, split into low and high bits. ``lows`` holds
    the low ``width`` bits of each offset. The high part of value ``i`` is the number of zeros
    before the ``i``-th set bit in ``highs``. ``ranks`` counts the set bits before each 512-bit
    block, so a select query needs only a binary search and a scan of one block.
    """

    count: int
    first: int
    width: int
    lows: np.ndarray
    highs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2**32 signed 64-bit integers."""
        values = np.asarray(values, np.int64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not descend")
        count = len(values)
        offsets = (values - values[:1]).view(np.uint64)
        width = max((int(offsets.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.empty((count, width), np.uint8)
        for bit in range(width):
            low_bits[:, bit] = offsets >> bit & 1
        set_positions = (offsets >> width).astype(np.int64) + np.arange(count)
        block_bits = 8 * _BLOCK_BYTES
        high_bits = np.zeros(
            (set_positions.max(initial=0) // block_bits + 1, block_bits), bool
        )
        high_bits.flat[set_positions] = True
        block_popcounts = high_bits.sum(axis=1)
        return cls(
            count,
            int(values[0]) if count else 0,
            width,
            np.packbits(low_bits, bitorder="little"),
            np.packbits(high_bits, axis=1, bitorder="little"),
            (np.cumsum(block_popcounts) - block_popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes` without decoding the values."""
        count, first, n_blocks, width = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ranks, highs, lows = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count, first, width, lows, highs.reshape(n_blocks, -1), ranks.view("<u4")
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by the ranks, high bits and low bits."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.first, len(self.ranks), self.width
        )
        return (
            header + self.ranks.tobytes() + self.highs.tobytes() + self.lows.tobytes()
        )

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.count)).any():
            raise IndexError(f"A position lies outside the {self.count} values")
        offsets = (self._select(positions) - positions) << self.width
        for bit in range(self.width):
            bit_positions = positions * self.width + bit
            offsets |= (self.lows[bit_positions >> 3] >> (bit_positions & 7) & 1) << bit
        return offsets + self.first

    def _select(self, target_ranks: np.ndarray) -> np.ndarray:
        """Return the positions in ``highs`` of the set bits with the given zero-based ranks."""
        rows = np.arange(len(target_ranks))
        block = np.searchsorted(self.ranks, target_ranks, "right") - 1
        remaining = target_ranks - self.ranks[block]
        block_bytes = self.highs[block]
        popcounts = np.bitwise_count(block_bytes)
        cumulative_counts = np.cumsum(popcounts, axis=1, dtype=np.int16)
        byte = (cumulative_counts <= remaining[:, None]).sum(axis=1)
        remaining -= cumulative_counts[rows, byte] - popcounts[rows, byte]
        bits = np.unpackbits(
            block_bytes[rows, byte][:, None], axis=1, bitorder="little"
        )
        bit = (np.cumsum(bits, axis=1, dtype=np.int16) <= remaining[:, None]).sum(
            axis=1
        )
        return 8 * (block * _BLOCK_BYTES + byte) + bit
