"""Jobs that run each operator with its default parameters on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label). The jobs return digests instead of large outputs so that
runs can be compared. Both classifiers hold out a quarter of the documents from training.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from billwright.llm.byte_pairs import BytePairCodec
from billwright.llm.corpus import use_small_batches
from billwright.llm.jaccard import cluster_by_jaccard
from billwright.llm.language import train_language_model
from billwright.llm.mixing import Mixture, round_robin_weights, plan_mixture
from billwright.llm.near_vectors import cluster_by_cosine
from billwright.llm.neighbours import build_index
from billwright.llm.passages import remove_repeated_passages
from billwright.llm.personal_data import train_span_model
from billwright.llm.quality import PASS_THRESHOLD, QualityModel, train_quality_model
from billwright.llm.token_files import read_token_files, write_token_files
from billwright.storage.scratch import resolve_output_folder

HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

_BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
_WORD_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_TOKEN_ID = 1
_QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Configure the session for long texts and read a Parquet table from ``folder``."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and its per-language spans."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    return docs.select("doc_id", model.label().alias("found")).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.spans",
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the pass threshold."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model_from_folder(docs, folder)
    return docs.select("doc_id", model.score().alias("score")).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {PASS_THRESHOLD}D) AS predicted",
    )


def train_quality_model_from_folder(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on the documents with labels in ``folder``, excluding the holdout."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return train_quality_model(docs, labels.filter(f"NOT {HOLDOUT_PREDICATE}"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read_table(spark, folder, "documents")
    # Emit the spans from a generator so Spark evaluates them once rather than per reference.
    doc_spans = docs.select(
        "doc_id", explode(array(train_span_model(docs).spans())).alias("spans")
    )
    format_spans_expr = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_exprs = (
        f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    return doc_spans.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_expr('filter(spans, s -> s.certain)')}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
    )


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors).search(
        vectors.filter(f"vec_id % {_QUERY_SAMPLE_INTERVAL} = 0")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words a corpus-sized mixture samples from each document."""
    return plan_default_mixture(read_table(spark, folder, "documents")).report()


def plan_default_mixture(docs: DataFrame) -> Mixture:
    """Plan a corpus-sized mixture with source weights 1, 2 and 3 assigned round-robin."""
    return plan_mixture(docs, round_robin_weights(1, 2, 3))


def export_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back offsets, token counts and checksums."""
    output = resolve_output_folder(spark, output)
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs,
        output,
        _resolve_tokenizer_path(tokenizers, _WORD_TOKENIZER_FILE),
        _EOS_TOKEN_ID,
    )
    return read_token_files(spark, output, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def encode_byte_pairs(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and report digests of the token ids and decoded text."""
    return round_trip_tokens(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def round_trip_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and decoded text."""
    codec = BytePairCodec.from_file(_resolve_tokenizer_path(tokenizers, _BYTE_BPE_FILE))
    encoded = docs.select("doc_id", codec.encode_and_decode().alias("tokens"))
    return encoded.select("doc_id", "tokens.ids", "tokens.decoded").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    normalized_text_expr = (
        r"trim(regexp_replace(text, '[\\x20\\x09-\\x0D]{2,}|[\\x09-\\x0D]', ' '))"
    )
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def join_by_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return cluster_by_jaccard(read_table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    return cluster_by_cosine(read_table(spark, folder, "embeddings"))


def _resolve_tokenizer_path(tokenizers: str | None, filename: str) -> Path:
    """Resolve a vocabulary file in the ``tokenizers`` folder, defaulting to ``$TOKENIZER_DIR``."""
    return Path(tokenizers or os.environ["TOKENIZER_DIR"]) / filename
