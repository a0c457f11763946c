"""Read and write binary token id files for training jobs.

A folder contains shards and ``manifest.parquet``, which is written last and lists the committed
shards. A shard is laid out as::

    token ids | document ids | document offsets | footer

Token ids are stored contiguously in little-endian order, using two bytes each if the vocabulary
fits and four otherwise. The next two sections are Elias-Fano sequences, which together take
about two bytes per document, compared with sixteen for uncompressed arrays.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from billwright.llm.arrays import (
    SLICE_SIZE,
    binaries,
    iter_row_slices,
    lists,
    sizes_to_offsets,
    slice_batches,
)
from billwright.llm.corpus import sanitize_text
from billwright.llm.elias_fano import EliasFano
from billwright.llm.pieces import ID_TYPE, PieceCache, expand_piece_ids
from billwright.llm.words import TokenizedTexts
from billwright.operators.ordering import running_sum
from billwright.sinks.parquet import write_parquet
from billwright.storage.files import resolve_filesystem
from billwright.storage.scratch import checkpoint_to_parquet

MANIFEST_FILE = "manifest.parquet"

# Byte lengths of the three sections, bytes per token id, and magic bytes marking a complete shard.
_FOOTER_FORMAT = "<qqqB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC_BYTES = b"TOKENS1"

# A shard's document ids and lengths are buffered in memory while it is written.
_MAX_SHARD_DOCUMENTS = 1 << 20
_DOCUMENTS_PER_READ = 1 << 14

# Words are sent to the tokenizer in batches, separated by a character that is rare in text.
_WORDS_PER_CALL = 200
_WORD_SEPARATOR = " \x01 "

# A word of Latin letters only, with an optional trailing full stop or comma.
_PLAIN_WORD_PATTERN = "^[A-Za-zß-öø-ÿ]+[.,]?$"

# A fast path is used only if it produces the same ids as the tokenizer for this text.
_PROBE_TEXT = (
    " New York's  12 34\tWord, Café.\n\n  AND\r\n\x0b\x0c. , 's \u0301é 語 a_b\n"
)

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TextEncoder:
    """Encodes texts with a tokenizer, using a per-word cache when that gives identical ids.

    Caching applies if the tokenizer ignores whitespace. If it is also case-insensitive and splits
    punctuation from words, ``Word,`` and ``word`` share a cache entry.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(self._encode_words, capacity=800_000)
        expected, self._parting_ids = self._encode([_PROBE_TEXT, _WORD_SEPARATOR])
        strategies = (self._by_plain_words, self._by_words, self._by_texts)
        self._way = next(
            encode
            for encode in strategies
            if encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        return self._way(texts)

    def _by_plain_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        normalized = pc.ascii_lower(words.vocabulary)
        for punctuation in ".,":
            normalized = pc.replace_substring(
                normalized, punctuation, f" {punctuation}"
            )
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        encoded_vocab = binaries(
            *self._by_words(pc.if_else(is_plain, normalized, words.vocabulary))
        )
        return expand_piece_ids(encoded_vocab, words)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._cache.ids(TokenizedTexts.of(texts))

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = self._encode(texts.to_pylist())
        return np.fromiter(chain.from_iterable(rows), ID_TYPE), sizes_to_offsets(
            list(map(len, rows))
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        starts = range(0, len(words), _WORDS_PER_CALL)
        joined = (
            _WORD_SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], ""])
            for start in starts
        )
        ids = np.fromiter(
            chain.from_iterable(self._encode([text])[0] for text in joined), ID_TYPE
        )
        separator_positions = np.flatnonzero(np.isin(ids, self._parting_ids))
        if len(self._parting_ids) != 1 or len(separator_positions) != len(words):
            return [np.array(row, ID_TYPE).tobytes() for row in self._encode(words)]
        offsets = np.append(0, separator_positions - np.arange(len(words)))
        return (
            binaries(np.delete(ids, separator_positions), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


class TokenShard:
    """A random-access reader for an open shard. Documents are indexed from 0."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("This is not a complete shard of token ids")
        token_bytes, doc_id_bytes, offset_bytes, bytes_per_id, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._file = file
        self._type = np.dtype(f"<u{bytes_per_id}")
        self._names = EliasFano.from_bytes(file.read_at(doc_id_bytes, token_bytes))
        self._borders = EliasFano.from_bytes(
            file.read_at(offset_bytes, token_bytes + doc_id_bytes)
        )

    def __len__(self) -> int:
        return self._borders.count - 1

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ids of documents ``[start, end)``. Null ids come first."""
        id_indices = np.arange(start, end) - (len(self) - self._names.count)
        non_null_ids = pa.array(self._names.take(id_indices[id_indices >= 0]))
        return pa.concat_arrays(
            [pa.nulls(len(id_indices) - len(non_null_ids), pa.int64()), non_null_ids]
        )

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token offsets for documents ``[start, end)``, plus the end offset."""
        return self._borders.take(np.arange(start, end + 1))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the concatenated token ids of documents ``[start, end)``."""
        start_byte, end_byte = (
            self._borders.take([start, end]) * self._type.itemsize
        ).tolist()
        return np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), self._type
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    eos_token_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and write the ids in ``doc_id`` order.

    Returns the manifest: one row per ``shard`` with its ``n_docs``, ``n_tokens`` and ``start``
    (global token offset). A shard is closed soon after reaching ``shard_tokens``, and a document
    is never split across shards, regardless of length.

    Every row is a document: null text is treated as empty, null ids sort first, and duplicate ids
    are ordered by text hash. Other columns are ignored, and empty input produces no shards. Each
    task attempt uses unique file names, so a failed attempt cannot corrupt the output.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    filesystem, base_path = resolve_filesystem(spark, folder)
    if (
        filesystem.get_file_info(f"{base_path}/{MANIFEST_FILE}").type
        != fs.FileType.NotFound
    ):
        raise FileExistsError(f"{folder} already holds token files")
    filesystem.create_dir(base_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", min(5 * SLICE_SIZE, shard_tokens)):
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, offsets = encoder.ids(batch["text"])
            ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], eos_token_id)
            yield batch["doc_id"], ids_with_eos, np.diff(offsets) + 1

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}-{uuid.uuid4().hex}.tokens"
            with filesystem.open_output_stream(f"{base_path}/{name}") as stream:
                n_docs, n_tokens = _write_shard(
                    stream, chain([first_batch], encoded_batches), shard_tokens
                )
            yield pa.record_batch(
                {"shard": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    # Each task warms its own cache, so keep partitions as large as the input splits.
    num_partitions = max(
        texts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = checkpoint_to_parquet(
        sorted_texts.mapInArrow(
            write_shards, "shard string, n_docs bigint, n_tokens bigint"
        )
    )
    running_totals = running_sum(
        shards.selectExpr("*", "0 AS corpus"), ["corpus"], ["shard"], "n_tokens"
    )
    manifest = running_totals.selectExpr(
        *shards.columns, "running_sum - n_tokens AS start"
    )
    return write_parquet(manifest, f"{folder}/{MANIFEST_FILE}")


def _write_shard(
    stream: pa.NativeFile, parts: Iterable[_EncodedBatch], size: int
) -> tuple[int, int]:
    """Write encoded batches until the shard is full, and return its document and token counts."""
    doc_id_chunks = []
    lengths = []
    n_docs = 0
    n_tokens = 0
    for doc_ids, ids, sizes in parts:
        stream.write(ids)
        doc_id_chunks.append(doc_ids.drop_null().to_numpy().copy())
        lengths.append(sizes)
        n_docs = n_docs + len(sizes)
        n_tokens = n_tokens + len(ids)
        if n_tokens >= size or n_docs >= _MAX_SHARD_DOCUMENTS:
            break
    doc_id_index = EliasFano.of(np.concatenate(doc_id_chunks)).to_bytes()
    offset_index = EliasFano.of(sizes_to_offsets(np.concatenate(lengths))).to_bytes()
    footer = (
        n_tokens * ids.itemsize,
        len(doc_id_index),
        len(offset_index),
        ids.itemsize,
        _MAGIC_BYTES,
    )
    stream.write(doc_id_index + offset_index + struct.pack(_FOOTER_FORMAT, *footer))
    return n_docs, n_tokens


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian 32-bit integers.
    """
    filesystem, base_path = resolve_filesystem(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{base_path}/{entry['shard']}") as file:
                yield from _read_shard(TokenShard(file), entry["start"], packed)

    manifest = spark.read.parquet(f"{folder}/{MANIFEST_FILE}").select("shard", "start")
    ids_type = "binary" if packed else "array<int>"
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        read_shards, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _read_shard(
    shard: TokenShard, before: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for chunk_start in range(0, len(shard), _DOCUMENTS_PER_READ):
        chunk_offsets = shard.offsets(
            chunk_start, min(chunk_start + _DOCUMENTS_PER_READ, len(shard))
        )
        for rows in iter_row_slices(chunk_offsets):
            doc_range = (chunk_start + rows.start, chunk_start + rows.stop)
            offsets = chunk_offsets[rows.start :]
            offsets = offsets[: rows.stop - rows.start + 1]
            ids = shard.tokens(*doc_range).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(*doc_range),
                    "start": before + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (binaries if packed else lists)(ids, offsets - offsets[0]),
                }
            )
