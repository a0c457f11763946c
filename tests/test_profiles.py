"""Tests that approximate profiles stay within tolerance of the exact results."""

import pytest

import billwright
from billwright.plain_sql import build_sql_statement
from billwright.reports.profiles import load_portal_bloom_filter
from tests.builders import invoice, write_tables
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    exact_counts = connect_duckdb(tables).sql("""
        SELECT coalesce(strftime(exported_at, '%Y-%m'), 'all'), count(*),
            count(DISTINCT internal_id),
            count(DISTINCT site) FILTER (site NOT IN ('', 'nan', 'NaN')),
            count(DISTINCT po_number) FILTER (po_number NOT IN ('', 'nan', 'NaN'))
        FROM invoices GROUP BY ROLLUP (strftime(exported_at, '%Y-%m'))
    """)
    estimates = billwright.approx_monthly_distincts(spark, tables).collect()
    for estimated, expected in zip(
        sorted(estimates), sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, tables):
    normalized = (
        connect_duckdb(tables)
        .sql(build_sql_statement("normalize_invoices"))
        .filter("total IS NOT NULL")
    )
    totals_by_group = dict(
        normalized.aggregate("billing_group, list(total)").fetchall()
    )
    estimates = billwright.approx_amount_quantiles(spark, tables).collect()

    assert {row.billing_group for row in estimates} == totals_by_group.keys()
    for row in estimates:
        totals = totals_by_group[row.billing_group]
        assert row.invoice_count == len(totals)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in totals
            assert sum(total < estimate for total in totals) <= (
                quantile + 0.002
            ) * len(totals)
            assert sum(total <= estimate for total in totals) >= (
                quantile - 0.002
            ) * len(totals)


def test_quantiles_preserve_decimal_precision_for_max_amount(spark, tmp_path):
    tables = write_tables(tmp_path, invoices=[invoice(1, "9999999999999999.99")])
    estimates = billwright.approx_amount_quantiles(spark, tables).first()
    assert str(estimates.p99) == "9999999999999999.99"


def test_portal_bloom_filter_has_no_false_negatives_and_can_be_reloaded(
    spark, tables, tmp_path
):
    exact_membership = connect_duckdb(tables).sql("""
        SELECT DISTINCT document_number,
            EXISTS (FROM portal_echo WHERE invoice_number = document_number)
        FROM invoices WHERE document_number NOT IN ('', 'nan', 'NaN')
    """)
    in_portal = dict(exact_membership.fetchall())

    screened_df = billwright.approx_portal_screen(spark, tables, str(tmp_path))

    confusion_matrix = to_multiset(
        [(in_portal[number], predicted) for number, predicted in screened_df.collect()]
    )
    assert confusion_matrix.total() == len(in_portal)
    assert confusion_matrix[True, True] == sum(in_portal.values()) > 0
    assert confusion_matrix[False, True] <= max(
        5, 0.01 * confusion_matrix[False, False]
    )
    bloom_filter = load_portal_bloom_filter(spark, str(tmp_path))
    rescreened_df = bloom_filter.screen(
        screened_df.drop("maybe_held"), "document_number", "maybe_held"
    )
    assert to_multiset(rescreened_df) == to_multiset(screened_df)
