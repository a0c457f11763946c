"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from billwright.llm.jobs import find_personal_data
from billwright.llm.label_model import estimate_reliabilities, fit_classifier
from billwright.llm.personal_data import redact_personal_data, train_span_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    sha256,
    read_table_rows,
)
from tests.support import to_multiset


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        sum(sum(divmod(weighted_digit, 10)) for weighted_digit in weighted_digits) % 10
        == 0
    )


HIGH_CONFIDENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTION_CASES = {
    "😀 mail a.b@example.com or +1 (202) 555-0143.": "😀 mail [EMAIL] or [PHONE].",
    "\ufefffrom 10.0.0.255\ufeff, not 10.0.0.256": "\ufefffrom [IP]\ufeff, not 10.0.0.256",
    "10.1.2.3 4111111111111111": "[IP] [CARD]",
    "+1 (202) 555-0143 4111111111111111 10.1.2.3": "[PHONE] [CARD] [IP]",
    "x.10.1.2.3.y@example.org!": "[EMAIL]!",
    "my card is 4111 1111 1111 1112": "my card is [CARD]",
    "write to pat [at] example [dot] com today": "write to [EMAIL] today",
    "call (202) 555-0143 now": "call [PHONE] now",
    "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
    "to DE89 3704 0044 0532 0130 00 soon": "to [IBAN] soon",
    "born on 1984-02-29 in May": "born on [BIRTH_DATE] in May",
    "at 12 Invented Oak Street, here": "at [ADDRESS], here",
    "Then Mary Fictional met Dr. Zorb Quux.": "Then [NAME] met Dr. [NAME].",
}

TEXTS_WITHOUT_PII = [
    "the number 4111111111111112 means nothing",
    "order 202-555-0143 was shipped on 2024-02-29",
    "ticket 123-45-6789 and hash ab202-555-0143cd",
    "Licensed under the General Public License, Version 2.0.",
    "between 1990-2005 sales rose by 12 500 000",
]


def find_high_confidence_spans(text):
    spans = [
        (match.start(), priority, match.end(), pii_type)
        for priority, (pii_type, (pattern, is_valid)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [f"{pii_type}:{start}:{end}" for start, _, end, pii_type in sorted(spans)]


def assert_high_confidence_spans_match(spark, data_dir):
    actual = index_by_id(find_personal_data(spark, data_dir))
    rows = read_table_rows(data_dir, "documents")
    assert len(actual) == len(rows)
    for row in rows:
        expected_spans = find_high_confidence_spans(row["text"])
        *counts, digest, serialized_spans = actual[row["doc_id"]]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in HIGH_CONFIDENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected_spans))
        assert [
            span for span in serialized_spans.split(",") if span in expected_spans
        ] == expected_spans
    return actual


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(
        make_documents_df(
            spark, [*REDACTION_CASES, *TEXTS_WITHOUT_PII, None], clashing=True
        )
    )


def test_high_confidence_spans_match_reference_regexes_on_fuzzed_text(spark, tmp_path):
    fragments = "4111111111111111 0000 1 25 0255 256 1.2.3.4 a@b.c @ . . - + +1 _ ( ) x é 😀".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=40)) for _ in range(500)
    ]
    make_documents_df(spark, [*texts, None, ""]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = assert_high_confidence_spans_match(spark, tmp_path)
    assert all(np.sum([row[:4] for row in results.values()], axis=0) > 10)


def test_sample_corpus_matches_reference_with_few_extra_detections(
    spark, medium_tables
):
    results = assert_high_confidence_spans_match(spark, medium_tables).values()
    assert np.mean([bool(row[-1]) for row in results if not any(row[:4])]) < 0.01


def test_redaction_uses_patterns_gazetteers_and_context(spark, model):
    expected = REDACTION_CASES | {
        text: text for text in [*TEXTS_WITHOUT_PII, *EDGE_CASE_TEXTS]
    }
    docs_df = make_documents_df(spark, expected, clashing=True)
    assert dict(docs_df.select("text", model.redact()).collect()) == expected


def test_redaction_avoids_quadratic_time_on_long_runs_and_many_spans(spark, model):
    texts = [
        "1 " * 200_000,
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    docs_df = make_documents_df(spark, [*texts, "é a@b.cd " * 20_000])
    redacted = [
        text for _, text in sorted(docs_df.select("doc_id", model.redact()).collect())
    ]
    assert redacted == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_redaction_preserves_all_rows_and_columns(spark):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (None, "clean"), (2, None)]
    redacted_df = redact_personal_data(
        make_documents_df(spark, rows, clashing=True).repartition(2)
    )
    expected = [(1, "[EMAIL]"), (1, "[EMAIL]"), *rows[2:]]
    assert to_multiset(redacted_df) == to_multiset(
        make_documents_df(spark, expected, clashing=True)
    )
    assert redact_personal_data(make_documents_df(spark, [])).count() == 0


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.55])
    labels = rng.choice([-1, 1], 20_000)
    votes = np.where(rng.random((20_000, 4)) < accuracies, 1, -1) * labels[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    counts = np.ones(len(votes))
    all_false_mask = np.zeros(len(votes), bool)

    estimated_accuracies, posteriors = estimate_reliabilities(
        votes, counts, all_false_mask, np.full(4, 0.75)
    )

    assert estimated_accuracies == pytest.approx(accuracies, abs=0.09)
    assert list(np.argsort(estimated_accuracies)) == [3, 2, 1, 0]
    assert ((posteriors > 0.5) == (labels > 0)).mean() > (
        (votes.sum(1) > 0) == (labels > 0)
    ).mean()

    informative_feature = np.where(
        rng.random(len(labels)) < 0.9, labels > 0, labels < 0
    )
    features = np.column_stack(
        [counts, informative_feature, rng.random(len(labels)) < 0.5]
    )
    *_, informative_weight, noise_weight = fit_classifier(
        votes, features, counts, posteriors, estimated_accuracies
    )
    assert informative_weight > 0.3 > 3 * abs(noise_weight)
