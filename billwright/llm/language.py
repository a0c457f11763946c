"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word using affix, character n-gram and
lexicon features. Learned transitions use neighbouring words to resolve ambiguous ones. Labels are
per document, so the CRF is trained on synthetic sequences built from several documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from billwright.llm.arrays import (
    SLICE_SIZE,
    apply_in_slices,
    lists,
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    mix_hash64,
    to_struct_array,
)
from billwright.llm.corpus import hash_fraction, sanitize_text
from billwright.llm.crf import forward_backward, likelihood_gradients
from billwright.llm.words import (
    TokenizedTexts,
    build_code_point_table,
    to_code_points,
    rolling_hashes,
    hash_sequences,
)
from billwright.operators.aggregates import count_rows

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
)
_FEATURE_BITS = 17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)

# Minimum number of occurrences in a language's sample for a word to be added to its lexicon.
_LEXICON_MIN_COUNT = 3

# Training sequences concatenate runs of consecutive words and may switch language between runs.
_RUNS_PER_DOCUMENT = 12
_MAX_RUN_WORDS = 16
_RUNS_PER_SEQUENCE = 4
_SWITCH_PROBABILITY = 0.25
_SEQUENCES_PER_STEP = 128
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class _WordLetters:
    """The flattened lowercase ``letters`` of a batch of words, with the letter count per word."""

    letters: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, is_letter: np.ndarray) -> _WordLetters:
        code_points, offsets = to_code_points(pc.utf8_lower(words))
        letter_mask = is_letter[code_points]
        return cls(
            code_points[letter_mask].astype(np.uint64), row_sums(letter_mask, offsets)
        )

    def hashes(self) -> np.ndarray:
        return hash_sequences(self.letters, self.sizes)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. ``listings[i]`` hashes the set of languages containing word ``lexicon[i]``."""

    languages: tuple[str, ...]
    is_letter: np.ndarray
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, text: Column | str = "text") -> Column:
        """Return a struct of the dominant ``lang``, its ``score`` and per-language ``spans``.

        The score is that language's expected fraction of the words containing a letter; ties are
        broken by language name. Spans are zero-based, end-exclusive ranges of whitespace-separated
        words. Texts are never truncated. Null texts and texts without letters get ``und``, 0 and
        no spans, as do all texts if the training data had no labelled words.
        """
        return apply_in_slices(
            self._label_texts,
            sanitize_text(text),
            _PREDICTION_SCHEMA,
            size=5 * SLICE_SIZE,
        )

    def _label_texts(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        word_letters = _WordLetters.of(words.vocabulary, self.is_letter)
        is_scorable = (word_letters.sizes[words.codes] > 0) & bool(self.languages)
        lengths = row_sums(is_scorable, words.offsets)
        emissions = self._scores(*self._features(word_letters), len(word_letters.sizes))
        emissions = emissions.take(words.codes[is_scorable], axis=0)
        marginals = forward_backward(emissions, lengths, self.transitions)[1]

        text_indices = parent_row_indices(lengths)
        expected_counts = np.stack(
            [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T],
            axis=1,
        )
        text_labels = np.where(
            lengths > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        language_names = pa.array([*self.languages, UNDETERMINED])
        score = np.minimum(expected_counts.max(axis=1) / np.maximum(lengths, 1), 1)

        word_labels = marginals.argmax(axis=1)
        is_span_start = run_start_mask(word_labels) | run_start_mask(text_indices)
        positions = concat_ranges(0, words.sizes)[is_scorable].astype(np.int32)
        spans = to_struct_array(
            lang=language_names.take(word_labels[is_span_start]),
            start=positions[is_span_start],
            end=positions[np.roll(is_span_start, -1)] + 1,
        )
        span_offsets = sizes_to_offsets(is_span_start)[sizes_to_offsets(lengths)]
        return to_struct_array(
            lang=language_names.take(text_labels),
            score=score,
            spans=lists(spans, span_offsets),
        )

    def _features(self, word_letters: _WordLetters) -> tuple[np.ndarray, np.ndarray]:
        """Extract hashed features as parallel arrays of word indices and feature indices."""
        sizes = word_letters.sizes
        offsets = sizes_to_offsets(word_letters.sizes)
        feature_groups = []
        for length in _AFFIX_LENGTHS:
            ngrams = rolling_hashes(word_letters.letters, length)
            eligible_words = np.flatnonzero(sizes >= length)
            feature_groups.append((eligible_words, ngrams[offsets[eligible_words]]))
            feature_groups.append(
                (eligible_words, ngrams[offsets[eligible_words + 1] - length])
            )
            if length in _NGRAM_LENGTHS:
                counts = np.maximum(sizes - length + 1, 0)
                feature_groups.append(
                    (
                        parent_row_indices(counts),
                        ngrams[concat_ranges(offsets[:-1], counts)],
                    )
                )

        hashes = word_letters.hashes()
        positions = np.searchsorted(self.lexicon, hashes)
        known_words = np.flatnonzero(
            np.searchsorted(self.lexicon, hashes, "right") > positions
        )
        feature_groups += [
            (known_words, hashes[known_words]),
            (known_words, self.listings[positions[known_words]]),
        ]
        feature_ids = [
            mix_hash64(mix_hash64(values) + group_id) >> (64 - _FEATURE_BITS)
            for group_id, (_, values) in enumerate(feature_groups)
        ]
        return np.concatenate(
            [word_ids for word_ids, _ in feature_groups]
        ), np.concatenate(feature_ids).view(np.int64)

    def _scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, num_words: int
    ) -> np.ndarray:
        sums = [
            np.bincount(word_ids, weights[feature_ids], num_words)
            for weights in self.weights
        ]
        return np.stack(sums, axis=1).astype(np.float32)


def train_language_model(
    docs: DataFrame, sample_rows: int = 4000, steps: int = 120, seed: int = 0
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``sample_rows`` documents.

    The sample is stratified equally by language using a hash of ``doc_id``, and word runs are drawn
    from anywhere in each sampled text. Rows without a language or without letters are skipped,
    duplicate rows count once per occurrence, and other columns are ignored.
    """
    runs = _sample_runs(docs, sample_rows, seed)
    is_letter = build_code_point_table(pc.utf8_is_alpha)
    words = TokenizedTexts.from_lists(runs["words"].combine_chunks())
    languages, run_labels = np.unique(runs["lang"].to_numpy(), return_inverse=True)
    num_labels = max(len(languages), 1)
    hashes = _WordLetters.of(words.vocabulary, is_letter).hashes()[words.codes]
    model = LanguageModel(
        tuple(languages),
        is_letter,
        *_build_lexicon(hashes, np.repeat(run_labels, words.sizes), num_labels),
        weights=np.zeros((num_labels, 1 << _FEATURE_BITS), np.float32),
        transitions=np.zeros((num_labels, num_labels), np.float32),
    )
    if len(languages):
        _fit_adagrad(model, words, run_labels, steps, np.random.default_rng(seed))
    return model


def _sample_runs(docs: DataFrame, sample_rows: int, seed: int) -> pa.Table:
    """Sample runs of ``words`` containing letters, labelled with and sorted by ``lang``."""
    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        expr(hash_fraction("doc_id", seed)).alias("draw"),
    )
    # The sample cannot contain more languages than rows, which bounds the broadcast size.
    language_counts = (
        count_rows(labelled, ["lang"])
        .orderBy(desc("row_count"), "lang")
        .limit(sample_rows)
    )
    fractions = language_counts.selectExpr(
        "lang", f"{sample_rows:d} / count(*) OVER () / row_count AS share"
    )
    words_sql = (
        r"filter(split(text, '[\\x20\\x09-\\x0D]+'), word -> word RLIKE '\\p{L}')"
    )
    start_sql = "1 + pmod(xxhash64(draw, run), greatest(size(words), 1))"
    length_sql = f"1 + pmod(xxhash64(run, draw), {_MAX_RUN_WORDS})"
    runs_sql = f"transform(sequence(1, {_RUNS_PER_DOCUMENT}), run -> slice(words, {start_sql}, {length_sql}))"
    sample = (
        labelled.join(broadcast(fractions), "lang")
        .filter(r"if(draw < share, text RLIKE '\\p{L}', false)")
        .selectExpr("lang", "draw", "share", f"{words_sql} AS words")
        .selectExpr("lang", "draw / share AS rank", f"{runs_sql} AS runs")
        .orderBy("rank", "lang", "runs")
        .limit(sample_rows)
    )
    runs = sample.selectExpr(
        "lang", "rank", "posexplode(runs) AS (run, words)"
    ).toArrow()
    return runs.sort_by([(name, "ascending") for name in ("lang", "rank", "run")])


def _build_lexicon(
    word_hashes: np.ndarray, labels: np.ndarray, num_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of frequent words and a hash of each word's set of languages."""
    word_counts = [
        np.unique(word_hashes[labels == label], return_counts=True)
        for label in range(num_labels)
    ]
    frequent_words = [
        hashes[counts >= _LEXICON_MIN_COUNT] for hashes, counts in word_counts
    ]
    lexicon = np.unique(np.concatenate(frequent_words))
    language_set_hashes = np.zeros(len(lexicon), np.uint64)
    for label, entries in enumerate(frequent_words, 1):
        positions = np.searchsorted(lexicon, entries)
        language_set_hashes[positions] = mix_hash64(
            language_set_hashes[positions] + label
        )
    return lexicon, language_set_hashes


def _fit_adagrad(
    model: LanguageModel,
    runs: TokenizedTexts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Maximise the likelihood in place with AdaGrad, sampling a new minibatch at each step."""
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(steps):
        batch = _sample_training_sequences(labels, rng)
        sizes = runs.sizes[batch]
        tokens = runs.codes[concat_ranges(runs.offsets[batch.ravel()], sizes.ravel())]
        unique_codes, tokens = np.unique(tokens, return_inverse=True)
        word_ids, feature_ids = model._features(
            _WordLetters.of(runs.vocabulary.take(unique_codes), model.is_letter)
        )
        emission_grads, transition_grads = likelihood_gradients(
            model._scores(word_ids, feature_ids, len(unique_codes))[tokens],
            sizes.sum(axis=1),
            model.transitions,
            np.repeat(labels[batch.ravel()], sizes.ravel()),
        )
        word_grads = (np.bincount(tokens, grad) for grad in emission_grads.T)
        weight_grads = np.stack(
            [
                np.bincount(feature_ids, grad[word_ids], 1 << _FEATURE_BITS)
                for grad in word_grads
            ]
        )
        for param, accumulator, grad in zip(
            parameters, accumulators, (weight_grads, transition_grads)
        ):
            accumulator += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(accumulator)


def _sample_training_sequences(
    labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one row of run indices per training sequence. ``labels`` must be sorted ascending."""
    shape = (_SEQUENCES_PER_STEP, _RUNS_PER_SEQUENCE)
    offsets = sizes_to_offsets(np.bincount(labels))
    switch_mask = rng.random(shape) < _SWITCH_PROBABILITY
    switch_mask[:, 0] = True
    num_labels = len(offsets) - 1
    sampled_labels = (
        np.cumsum(switch_mask * rng.integers(num_labels, size=shape), axis=1)
        % num_labels
    )
    return rng.integers(offsets[sampled_labels], offsets[sampled_labels + 1])
