import random
from collections import Counter, defaultdict

import pytest

from billwright.llm.jobs import mix_sources
from billwright.llm.mixing import round_robin_weights, named_weights, plan_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    read_table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset, create_df

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_targets_match_hand_computed_values(spark):
    # In code point order, weights are B=1, a=2, é=3, null=1. Of the 700-word budget, é is capped at 30
    # instead of 300. Source a would then get 335 but is capped at 300, leaving 185 each for B and null.
    source_sizes = {"a": 100, "B": 400, None: 190, "é": 10}
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 5)
    ]
    docs_df = create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, "a b\tc\nd  e", source) for n, source in enumerate(sources)],
    )

    report = plan_mixture(docs_df, round_robin_weights(1, 2, 3)).report().collect()

    targets = {"a": 300, "B": 185, None: 185, "é": 30}
    assert {sources[row.doc_id]: row.target for row in report} == targets
    assert {sources[row.doc_id]: row.source_size for row in report} == source_sizes
    assert (
        Counter(sources[row.doc_id] for row in report for _ in range(row.taken))
        == targets
    )


def test_threshold_sampling_matches_hash_order_and_is_monotonic_in_budget(
    spark, as_at_scale
):
    rng, budgets = random.Random(0), (0.1, 0.5, 1.3)
    rows = [
        (n, "w " * rng.randint(1, 9), "hot" if n % 4 else f"s{n % 3}")
        for n in range(9000)
    ]
    docs_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    mixture = plan_mixture(
        docs_df, named_weights({"hot": 2, "s0": 0}, others=1), budgets
    )
    hash_ordered_ids = [row.doc_id for row in mixture.sizes.orderBy("draw").collect()]

    previous_copies = Counter()
    for budget in budgets:
        report = {row.doc_id: row for row in mixture.report(budget).collect()}
        targets = {rows[n][2]: row.target for n, row in report.items()}
        assert sum(targets.values()) == pytest.approx(
            budget * sum(r.size for r in report.values())
        )
        assert targets["s0"] == 0
        cumulative_sizes = Counter()
        for row in map(report.get, hash_ordered_ids):
            source = rows[row.doc_id][2]
            full_epochs, remainder = divmod(int(row.target + 0.5), row.source_size)
            assert row.copies == full_epochs + (
                cumulative_sizes[source] + row.size / 2 <= remainder
            )
            cumulative_sizes[source] += row.size
        copies = Counter({n: row.copies for n, row in report.items()})
        assert previous_copies <= copies
        previous_copies = copies
    assert (
        Counter(row.doc_id for row in mixture.apply(docs_df, 1.3).collect()) == copies
    )


def test_mixing_edge_case_rows_preserves_columns_and_is_deterministic(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, None, "wordless"),
        (None, "a b", None),
        (21, "c", "twice"),
        (21, "c", "twice"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows))
    mixture = plan_mixture(docs_df, round_robin_weights(1, 2, 3))
    report = mixture.report().collect()

    assert to_multiset(row[:2] for row in report) == to_multiset(
        (n, len(split_on_whitespace(text))) for n, text, _ in rows
    )
    copies = {row.doc_id: row.copies for row in report}
    assert (copies[20], copies[21], copies[None]) == (0, 3, 3)
    expected_rows = [
        row for row in docs_df.collect() for _ in range(copies[row.doc_id])
    ]
    assert to_multiset(mixture.apply(docs_df)) == to_multiset(expected_rows)
    assert to_multiset(
        plan_mixture(docs_df.repartition(5), round_robin_weights(1, 2, 3)).report()
    ) == to_multiset(report)


def test_rows_with_null_ids_meet_target(spark):
    docs_df = create_df(
        spark, SOURCE_DOCUMENT_SCHEMA, [(None, f"text {n}", "web") for n in range(500)]
    )
    mixture = plan_mixture(docs_df, round_robin_weights(1), budgets=[0.4])
    assert sum(row.taken for row in mixture.report().collect()) == 400
    assert mixture.apply(docs_df).count() == 200


def test_empty_input_returns_empty_mixture(spark):
    docs_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    mixture = plan_mixture(docs_df, round_robin_weights(1, 2, 3))
    assert mixture.report().count() == mixture.apply(docs_df).count() == 0


def test_sample_corpus_meets_every_target_within_half_a_document(spark, medium_tables):
    report = index_by_id(mix_sources(spark, medium_tables))
    rows_by_source = defaultdict(list)
    for row in read_table_rows(medium_tables, "documents"):
        rows_by_source[row["source"]].append(report[row["doc_id"]])
    for rows in rows_by_source.values():
        sizes, (source_size, *_), (target, *_), sampled_sizes, _ = zip(*rows)
        assert sum(sizes) == source_size
        assert abs(sum(sampled_sizes) - target) <= max(sizes) / 2 + 0.5
        assert all(
            sampled_size <= 3 * size for sampled_size, size in zip(sampled_sizes, sizes)
        )
