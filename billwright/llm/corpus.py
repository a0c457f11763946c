"""Shared document helpers: text sanitization, id deduplication, sampling and Bloom filter joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from billwright.functions.quoting import quote
from billwright.operators.aggregates import aggregate, count_rows, last_per_key

# Bloom filter size for `join_annotations`, in 64-bit words (one per row), regardless of id count.
_BLOOM_FILTER_WORDS = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is 16 times larger, and both the JVM and Python hold one batch per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def deduplicate_by_id(df: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by id, keeping the row with the greatest values.

    Rows with a null id are dropped because they cannot be referenced. Only the ids are shuffled
    unless there are duplicates. ``order`` gives expressions to compare instead of the columns.
    """
    non_null_df = df.filter(f"{quote(key)} IS NOT NULL")
    if not count_rows(non_null_df, [key]).filter("row_count > 1").count():
        return non_null_df
    return last_per_key(
        non_null_df, [key], order or [name for name in df.columns if name != key]
    )


def select_document_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, applying :func:`sanitize_text` and :func:`deduplicate_by_id`."""
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return deduplicate_by_id(texts_df, "doc_id")


def hash_fraction(expr: str, seed: int) -> str:
    """Build SQL that deterministically hashes ``expr`` and ``seed`` to a number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({expr}, {seed:d}), 11) / {float(1 << 53)}D)"


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, how: str
) -> DataFrame:
    """Join documents to a materialized annotations table on ``doc_id``: inner, left or left_anti.

    Documents are large and most have no annotation. A fixed-size Bloom filter lets those skip
    the shuffle. As the filter saturates, more false positives go through the regular join.
    """
    word_expr = f"pmod(xxhash64(doc_id), {_BLOOM_FILTER_WORDS}) AS _word"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(xxhash64(doc_id, {seed}) & 63))" for seed in (1, 2)
    )
    bloom_df = aggregate(
        annotations_df.selectExpr("doc_id", word_expr),
        ["_word"],
        _bits=f"bit_or({mask_expr})",
    )
    probed_df = docs_df.selectExpr("*", word_expr).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_match = f"(({mask_expr}) & ~coalesce(_bits, 0)) = 0"
    joined_df = (
        probed_df.filter(might_match)
        .drop("_word", "_bits")
        .join(annotations_df, "doc_id", how)
    )
    if how == "inner":
        return joined_df
    unmatched_df = probed_df.filter(f"NOT {might_match}").drop("_word", "_bits")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
