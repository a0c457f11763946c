"""Document quality scoring with gradient-boosted trees over language-independent features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from billwright.llm.arrays import (
    apply_in_slices,
    lists,
    parent_row_indices,
    row_sums,
    run_start_mask,
    mix_hash64,
)
from billwright.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from billwright.llm.corpus import hash_fraction, sanitize_text
from billwright.llm.words import (
    TokenizedTexts,
    build_code_point_table,
    to_code_points,
    rolling_hashes,
)
from billwright.operators.aggregates import aggregate
from billwright.storage.scratch import checkpoint

PASS_THRESHOLD = 0.7

_CHARACTER_CLASSES = ("symbol", "lower", "upper", "digit", "space", "punctuation")
_SENTENCE_TERMINATORS = ".!?…。！？"
_PUNCTUATION = _SENTENCE_TERMINATORS + ",;:'\"()-‘’“”«»¿¡，、"


@dataclass(frozen=True)
class QualityModel:
    """A trained tree ensemble and the character class table used to compute its features."""

    kinds: np.ndarray
    forest: GradientBoostedTrees

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        return apply_in_slices(self._score_texts, sanitize_text(text), "double")

    def keep_good(
        self, docs: DataFrame, threshold: float = PASS_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, keeping all columns."""
        return docs.filter(self.score() >= threshold)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.forest.chances(
                _to_feature_matrix(compute_text_statistics(texts, self.kinds))
            )
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    num_trees: int = 80,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier for the 0/1 ``labels.quality`` on at most ``sample_rows`` documents.

    The tables are joined on ``doc_id`` and sampled by its hash. Null ids, null labels and other
    columns are ignored. A document with multiple labels gets their mean. If no document is
    labelled, every text scores 0.5.
    """
    sample_key = expr(hash_fraction("doc_id", seed))
    mean_labels = aggregate(
        labels.filter("quality IS NOT NULL"), ["doc_id"], label="avg(quality)"
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = checkpoint(
        matched_labels.orderBy(sample_key, "doc_id").limit(sample_rows)
    )
    char_classes = build_character_class_table()

    def extract_features(texts: pa.Array) -> pa.Array:
        features = _to_feature_matrix(compute_text_statistics(texts, char_classes))
        return lists(features.ravel(), np.arange(len(features) + 1) * features.shape[1])

    features_col = apply_in_slices(
        extract_features, sanitize_text(), "array<double>"
    ).alias("statistics")
    # The first limit bounds the broadcast; the second caps the sample if docs has duplicate ids.
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = checkpoint(
        examples.select(sample_key.alias("draw"), "label", features_col)
    )
    sample = examples.orderBy("draw", "statistics").limit(sample_rows).toArrow()
    values = pc.list_flatten(sample["statistics"]).to_numpy()
    features = values.reshape(len(sample), -1 if len(sample) else 0)
    ensemble = fit_boosted_trees(
        features, sample["label"].to_numpy(), num_trees, max_depth, learning_rate, seed
    )
    return QualityModel(char_classes, ensemble)


def build_character_class_table() -> np.ndarray:
    """Map every code point to its character class for :func:`compute_text_statistics`."""
    class_members = {
        "lower": build_code_point_table(pc.utf8_is_alpha),
        "upper": build_code_point_table(pc.utf8_is_upper),
        "digit": build_code_point_table(pc.utf8_is_numeric),
        "space": build_code_point_table(pc.utf8_is_space),
        "punctuation": list(map(ord, _PUNCTUATION)),
    }
    char_classes = np.zeros(len(class_members["lower"]), np.uint8)
    for class_name, code_points in class_members.items():
        char_classes[code_points] = _CHARACTER_CLASSES.index(class_name)
    return char_classes


def compute_text_statistics(
    texts: pa.Array, char_classes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute character, word and line statistics per text. A zero denominator gives 0."""
    code_points, offsets = to_code_points(texts)
    char_counts = np.diff(offsets)
    num_classes = len(_CHARACTER_CLASSES)
    bin_indices = (
        parent_row_indices(char_counts) * num_classes + char_classes[code_points]
    )
    class_counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )

    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.vocabulary), -1)
    ends_sentence = pc.is_in(last_chars, pa.array(list(_SENTENCE_TERMINATORS)))
    return {
        "characters": char_counts,
        **{
            name: _safe_ratio(count, char_counts)
            for name, count in zip(_CHARACTER_CLASSES, class_counts.T)
        },
        "words": words.sizes,
        "word_length": _mean_per_text(words, word_lengths),
        "short_words": _mean_per_text(words, word_lengths <= 3),
        "long_words": _mean_per_text(words, word_lengths > 20),
        "plain_words": _mean_per_text(
            words, np.asarray(pc.utf8_is_alpha(words.vocabulary))
        ),
        "line_length": _safe_ratio(words.sizes, lines.sizes),
        "finished_lines": _mean_per_text(lines, np.asarray(ends_sentence)),
        **_compute_repetition_stats("line", lines, 1),
        **_compute_repetition_stats("word", words, 1),
        **_compute_repetition_stats("pair", words, 2),
        **_compute_repetition_stats("phrase", words, 5),
    }


def _compute_repetition_stats(
    name: str, tokens: TokenizedTexts, ngram_size: int
) -> dict[str, np.ndarray]:
    """Compute each text's duplicate n-gram fraction, overall and for its most frequent n-gram."""
    starts, counts = tokens.runs(ngram_size)
    hashes = rolling_hashes(mix_hash64(tokens.codes.astype(np.uint64) + 1), ngram_size)[
        starts
    ]
    keys = np.sort(parent_row_indices(counts) << 40 | (hashes >> 24).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    text_indices = keys[run_starts] >> 40
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    return {
        f"repeated_{name}s": _safe_ratio(
            np.bincount(text_indices, repeats, len(counts)), counts
        ),
        f"top_{name}": _safe_ratio(max_repeats, counts),
    }


def _mean_per_text(tokens: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    return _safe_ratio(row_sums(values[tokens.codes], tokens.offsets), tokens.sizes)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _to_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(list(statistics.values()), axis=1, dtype=np.float64)
