"""PII detection and redaction using weak supervision and native Spark SQL.

The patterns in :mod:`.finders` generate candidate spans, and regex, gazetteer and context labelers
vote on each. A single pass counts the vote patterns across the corpus. From these counts
:mod:`.label_model` estimates each labeler's accuracy and trains a span classifier, whose weights
are inlined into the query as literals. Texts are never shuffled and never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from billwright.functions.quoting import literal, quote
from billwright.llm.finders import (
    NEGATIVE_CUES,
    PII_DETECTORS,
    PII_TYPES,
    PiiDetector,
    build_word_pattern,
)
from billwright.llm.label_model import estimate_reliabilities, fit_classifier
from billwright.operators.aggregates import count_rows

# Prior accuracy of each labeler, updated from the corpus during training.
LABELER_PRIORS = {
    "form": 0.85,
    "boundary": 0.97,
    "gazetteer": 0.7,
    "cue": 0.95,
    "counter_cue": 0.95,
}

# Span features that the classifier uses in addition to the labeler votes.
_FEATURE_EXPRS = (
    "true",
    r"before RLIKE '[:=] ?\\z'",
    r"before RLIKE '(^|\\n)\\z'",
    r"after RLIKE '^[.,;\\n]?\\z'",
    "found RLIKE '[ -]'",
)

# A cue must occur within this many characters before a span, with at most two words in between.
_CONTEXT_CHARS = 48
_CUE_PROXIMITY_PATTERN = r"(?!\p{L})(?:\P{L}++\p{L}++){0,2}[^\p{L}\n]*+\z"


@dataclass(frozen=True)
class SpanModel:
    """Labeler ``accuracies`` and classifier ``weights`` for each PII detector."""

    accuracies: tuple[dict[str, float], ...]
    weights: tuple[tuple[float, ...], ...]

    def spans(self, column: str = "text") -> Column:
        """Return a column's PII spans as an array of ``start``, ``end``, ``kind`` and ``certain``.

        Offsets are 0-based, end-exclusive code point positions. Spans are sorted by start and then
        in the order of :data:`.finders.PII_TYPES`. Spans marked ``certain`` are always included,
        even if they overlap. Others are included if the classifier accepts them and no earlier
        span covers them. Texts are never truncated, and null text has no spans.
        """
        return expr(_bind_text(column, self._spans()))

    def redact(self, column: str = "text") -> Column:
        """Replace each span with a placeholder for its PII type, such as ``[EMAIL]``.

        Overlapping spans share one placeholder. Null text and text without spans are unchanged.
        """
        # UTF-32 allows random access to any span, whereas UTF-8 must be scanned from the start.
        substring_expr = "decode(X'0000FEFF' || substr(wide, 4 * {} + 1, 4 * ({} - {})), 'UTF-32')".format
        prev_end = "coalesce(get(reach, i - 1), 0)"
        replacement_expr = f"{substring_expr(prev_end, 's.start', prev_end)} || '[' || upper(s.kind) || ']'"
        last_end = "array_max(reach)"
        redacted_expr = _bind_variables(
            f"array_join(transform(spans, (s, i) -> if(s.start >= {prev_end}, {replacement_expr}, '')), '')"
            f" || {substring_expr(last_end, 'length(text)', last_end)}",
            wide="encode(text, 'UTF-32')",
            reach=_scan("spans.end", "greatest(a, b)"),
        )
        redacted_or_null = _bind_variables(
            f"if(size(spans) = 0, NULL, {redacted_expr})", spans=self._spans()
        )
        return expr(
            f"coalesce({_bind_text(column, redacted_or_null)}, {quote(column)})"
        )

    def _spans(self) -> str:
        weights = ", ".join(
            f"array({', '.join(f'{w!r}D' for w in row)})" for row in self.weights
        )
        products = f"zip_with(c.evidence, array({weights})[c.finder], (x, w) -> x * w)"
        is_accepted = f"c.certain OR aggregate({products}, 0D, (a, b) -> a + b) > 0"
        rank = f"array({', '.join(str(PII_TYPES.index(detector.kind)) for detector in PII_DETECTORS)})[c.finder]"
        sort_key = f"struct(c.start, {rank} AS rank, NOT c.certain AS added, c.end)"
        pii_type = f"array({', '.join(map(literal, PII_TYPES))})[s.rank]"
        span_expr = (
            f"struct(s.start, s.end, {pii_type} AS kind, NOT s.added AS certain)"
        )
        keep_predicate = "NOT s.added OR s.end > coalesce(get(reach, i - 1), 0)"
        return _bind_variables(
            f"transform(filter(sorted, (s, i) -> {keep_predicate}), s -> {span_expr})",
            sorted=f"sort_array(transform(filter({_candidate_spans_expr()}, c -> {is_accepted}), c -> {sort_key}))",
            reach=_scan("sorted.end", "greatest(a, b)"),
        )


def train_span_model(docs: DataFrame, column: str = "text") -> SpanModel:
    """Train a span model from labeler votes on a text column. No labeled data is required.

    All rows are used and other columns are ignored. For a PII type with no candidates, such as
    when the input is empty, the labelers keep their prior accuracies.
    """
    candidates_df = docs.selectExpr(
        f"inline({_bind_text(column, _candidate_spans_expr())})"
    )
    # Safe to collect: at most 2 * 3**5 * 2**4 rows per detector, regardless of corpus size.
    pattern_counts = sorted(
        count_rows(candidates_df, ["finder", "certain", "evidence"]).collect()
    )
    accuracies, weights = [], []
    for detector_idx in range(len(PII_DETECTORS)):
        rows = [
            (n, certain, *evidence)
            for idx, certain, evidence, n in pattern_counts
            if idx == detector_idx
        ]
        table = np.array(rows, float).reshape(
            len(rows), 2 + len(LABELER_PRIORS) + len(_FEATURE_EXPRS)
        )
        counts, is_certain = table[:, 0], table[:, 1] > 0
        votes, features = np.split(table[:, 2:], [len(LABELER_PRIORS)], axis=1)
        priors = np.array(list(LABELER_PRIORS.values()))
        estimated_accuracies, soft_labels = estimate_reliabilities(
            votes, counts, is_certain, priors
        )
        accuracies.append(dict(zip(LABELER_PRIORS, estimated_accuracies.tolist())))
        weights.append(
            tuple(
                fit_classifier(
                    votes, features, counts, soft_labels, estimated_accuracies
                ).tolist()
            )
        )
    return SpanModel(tuple(accuracies), tuple(weights))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Train on the documents and redact their ``text``, preserving all rows and other columns."""
    return docs.withColumn("text", train_span_model(docs).redact())


def _candidate_spans_expr() -> str:
    """Build SQL for all candidate spans in ``text``, with votes and features as ``evidence``."""
    detector_exprs = ", ".join(
        _detector_spans_expr(*indexed_detector)
        for indexed_detector in enumerate(PII_DETECTORS)
    )
    return _bind_variables(f"concat({detector_exprs})", has_digit="text RLIKE '[0-9]'")


def _detector_spans_expr(detector_idx: int, detector: PiiDetector) -> str:
    def vote_expr(predicate: str | None) -> str:
        return f"if({predicate}, 1, -1)" if predicate else "0"

    def preceded_by(cue_pattern: str) -> str:
        return "before RLIKE " + literal(
            rf"(?<!\p{{L}}){cue_pattern}{_CUE_PROXIMITY_PATTERN}"
        )

    votes = {
        "form": vote_expr(detector.check and "valid"),
        "boundary": r"-int(right(before, 1) || after RLIKE '[\\p{L}\\p{N}_]')",
        "gazetteer": vote_expr(detector.gazetteer),
        "cue": f"if({preceded_by(build_word_pattern(detector.cues))}, 1, {-detector.needs_cue})",
        "counter_cue": f"-int({preceded_by(NEGATIVE_CUES)})",
    }
    evidence = [
        *(votes[name] for name in LABELER_PRIORS),
        *(f"int({feature})" for feature in _FEATURE_EXPRS),
    ]
    span_expr = _bind_variables(
        f"struct({detector_idx} AS finder, ends[i] - length(found) AS start, ends[i] AS end, "
        f"{detector.certain} AND valid AS certain, array({', '.join(evidence)}) AS evidence)",
        before=f"lower(right(gaps[i], {_CONTEXT_CHARS}))",
        after="left(gaps[i + 1], 1)",
        valid=detector.check or "false",
    )
    span_or_null = _bind_variables(
        f"if({detector.shape}, {span_expr}, NULL)",
        digits="regexp_replace(found, '[^0-9]', '')",
    )
    spans_expr = _bind_variables(
        f"filter(transform(matches, (found, i) -> {span_or_null}), span -> span IS NOT NULL)",
        gaps=f"split(text, {literal(detector.pattern)})",
        ends=_scan(
            "transform(matches, (found, i) -> length(gaps[i]) + length(found))", "a + b"
        ),
    )
    matches_expr = f"if({detector.needs}, regexp_extract_all(text, {literal(detector.pattern)}, 0), array())"
    return _bind_variables(
        f"if(size(matches) = 0, array(), {spans_expr})", matches=matches_expr
    )


def _bind_text(column: str, body: str) -> str:
    return _bind_variables(
        body, text=f"coalesce(make_valid_utf8(string({quote(column)})), '')"
    )


def _bind_variables(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, for ``body``. Names shadow columns."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _scan(array_expr: str, combine_expr: str) -> str:
    """Build SQL for a prefix scan of non-negative numbers, with ``combine_expr`` over ``a``, ``b``.

    The stride doubles on each pass, since appending one element at a time would be quadratic.
    """
    prev_value = "coalesce(get(so_far, j - shiftleft(1, step)), 0)"
    return _bind_variables(
        "aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers, "
        f"(so_far, step) -> transform(so_far, (a, j) -> {_bind_variables(combine_expr, b=prev_value)}))",
        numbers=array_expr,
    )
