"""Flat array representations of text: code points, words and n-gram hashes."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from billwright.llm.arrays import (
    binaries,
    sizes_to_offsets,
    concat_ranges,
    get_binary_buffers,
    mix_hash64,
)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of all texts and each text's offset into them."""
    utf32_bytes = str(get_binary_buffers(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def build_code_point_table(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by evaluating an Arrow string predicate on every code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    utf8_bytes = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    return predicate(binaries(utf8_bytes, offsets).view(pa.string())).to_numpy(
        zero_copy_only=False
    )


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by combining two smaller windows, which may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each complete sliding window of ``window_size`` values."""
    return sliding_reduce(
        hashes,
        window_size,
        lambda left, right: mix_hash64(left * 0xD6E8FEB86659FD93 + right),
    )


def hash_sequences(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each row of a ragged array."""
    positional_hashes = mix_hash64(
        mix_hash64(hashes) + concat_ranges(1, sizes).view(np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(positional_hashes))
    return np.diff(prefix_sums[sizes_to_offsets(sizes)])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` into a ``vocabulary``, with per-text ``offsets``."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> TokenizedTexts:
        """Build from one list of tokens per text, dropping empty strings."""
        offsets = sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        if not non_empty.all():
            tokens = tokens.filter(non_empty)
            offsets = sizes_to_offsets(non_empty)[offsets]
        encoded = tokens.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram start positions and per-text counts. N-grams never span texts."""
        counts = np.maximum(self.sizes - ngram_size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts
