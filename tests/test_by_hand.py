"""Test the reports on a small billing month against rows hand-computed from their definitions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

import billwright
from billwright.errors import UnbalancedTotalsError
from billwright.plans.upload import upload_rows
from tests.builders import EXPORTED_AT, write_tables
from tests.small_month import LATE_EXPORT_TIME, TABLES
from tests.support import to_multiset

FEBRUARY = date(2024, 2, 1)
DATED = datetime(2024, 3, 1)

OPTIONS = {"heavy_billing_keys": {"one_in": 3}}

EXPECTED = {
    "stranded_invoices": [
        (13, "INV13", "AAA1", "PO1", 200, date(2024, 2, 15), "not_a_whole_month"),
        (14, "INV14", "BBB1", "PO2", 9, date(2024, 3, 15), "dated_outside_window"),
    ],
    "invoice_corrections": [
        (12, column, "$60", "$70", EXPORTED_AT, LATE_EXPORT_TIME)
        for column in ("subtotal", "total")
    ],
    "invoice_rejects": [
        (10, EXPORTED_AT, column, "abc") for column in ("subtotal", "total")
    ],
    "invoice_disposition": [
        *[(n, EXPORTED_AT, "uploaded", "CON1") for n in (1, 2, 2)],
        (3, LATE_EXPORT_TIME, "uploaded", "CON1"),
        *[(n, EXPORTED_AT, "unfunded", None) for n in (4, 5, 6)],
        *[(n, EXPORTED_AT, "date_conflict", None) for n in (7, 8)],
        (9, EXPORTED_AT, "unknown_site", None),
        (10, EXPORTED_AT, "malformed", None),
        (11, EXPORTED_AT, "no_po", None),
        *[(n, EXPORTED_AT, "date_window", None) for n in (12, 13, 14)],
        (12, LATE_EXPORT_TIME, "date_window", None),
    ],
    "control_totals": [
        ("PO1", 350, 100, 0, 0, 250),
        ("PO2", 120, 0, 120, 0, 0),
        ("po3", 15, 0, 15, 0, 0),
        ("PO3", 30, 0, 0, 30, 0),
        (None, 5, 0, 5, 0, 0),
    ],
    "suggest_po_matches": [("CCC1", "po3", 1, 15, "PO3", 0, 1)],
    "portal_differences": [
        ("CON1", "upload_only", 2, 250),
        ("con1 ", "portal_only", 1, None),
        ("OLD", "portal_only", 2, None),
    ],
    "portal_near_misses": [("CON1", 250, "con1 ", 1)],
    "consolidated_number_audit": [
        ("shared_number", "AAA1 - PO1", "CON1", 2),
        ("shared_number", "AAA1X - PO1", "CON1", 1),
        ("no_number", "CCC1 - PO3", None, 2),
        ("stale_key", "ZZZ1 - PO7", "CON7", None),
    ],
    "cluster_funds_check": [
        ("AAA1", "PO1", 1, 300, 300, True),
        ("AAA1X", "PO1", 1, 50, 300, True),
        ("BBB1", "PO2", 2, 120, 100, False),
        ("CCC1", "po3", 1, 15, None, False),
        ("CCC1", "PO3", 1, 30, 1000, True),
    ],
    "duplicate_billing": [
        ("AAA1", "PO1", FEBRUARY, date(2024, 2, 29), "cleaning", 100, 2, 1, 2, 100)
    ],
    "repeated_invoice_ids": [
        (2, 2, 1, 1, EXPORTED_AT, EXPORTED_AT),
        (12, 2, 2, 2, EXPORTED_AT, LATE_EXPORT_TIME),
    ],
    "tax_audit": [(13, "AAA1", 100, 10, 200, 90, 10, 0)],
    "funding_shortfall": [("PO2", 2, 40, 0, 0, 1), ("po3", 0, 0, 1, 15, 2)],
    "po_utilization": [
        ("PO1", 1, 300, 4, 350, "billed", 350 / 300),
        ("PO2", 1, 100, 2, 120, "billed", 1.2),
        ("PO3", 1, 1000, 2, 30, "billed", 0.03),
        ("po3", 0, None, 1, 15, "no_lines", None),
        ("PO99", 1, 50, 0, 0, "idle", 0.0),
    ],
    "shared_balance_overdraw": [("PO1", "AAA1", 2, 350, 300, 50)],
    "exception_aging": [
        ("Depot", "over_balance", 14, 2, 120),
        ("Depot", "no_balance", 14, 1, 15),
        ("Depot", "no_po", 14, 1, 5),
    ],
    "billing_summary": [
        (0, None, None, None, 10, 5, 380, 140),
        *[
            (depth, *dimensions[:depth], *[None] * (3 - depth), *metrics)
            for depth in (1, 2, 3)
            for dimensions, metrics in [
                (("East", "Depot", "Depot"), (5, 2, 350, 5)),
                (("West", "Yard", "Depot"), (2, 2, 0, 120)),
                ((None, "Shop", "Depot"), (3, 1, 30, 15)),
            ]
        ],
    ],
    "billing_gaps": [("AAA1", "PO1", date(2023, 12, 1), date(2023, 12, 1), 1, False)],
    "monthly_site_variance": [
        ("AAA1", date(2023, 11, 1), 130, None, None, None),
        ("AAA1", date(2024, 1, 1), 200, None, None, None),
        ("AAA1", FEBRUARY, 305, 200, 105, 0.525),
        *[
            (site, FEBRUARY, total, None, None, None)
            for site, total in {
                "AAA1X": 50,
                "BBB1": 89,
                "BBB2": 40,
                "CCC1": 45,
                "GONE": 7,
            }.items()
        ],
    ],
    "lookup_conflicts": [
        ("site_master", "AAA1", 2, 2, 0, "Depot"),
        ("consolidation_map", "AAA1 - PO1", 2, 2, 0, "CON1"),
    ],
    "unknown_sites": [("GONE", 1, 1, 7)],
    "colocated_pairs": [
        ("AAA1", "PO1", "AAA1", "AAA1", 300, 300, 300),
        ("AAA1X", "PO1", "AAA1X", "AAA1X", 50, 50, 50),
        ("BBB1", "PO2", "BBB2", "BBB2", 80, 40, 120),
        ("BBB2", "PO2", "BBB1", "BBB1", 40, 80, 120),
        ("CCC1", "po3", "CCC1", "CCC1", 15, 15, 15),
        ("CCC1", "PO3", "CCC1", "CCC1", 30, 30, 30),
    ],
    "single_invoice_groups": [("AAA1X", "PO1", 3, "INV3", 50, 50)],
    "preview_invoices": [
        (1, 1, DATED, "AAA1", 100),
        (2, 2, DATED, "AAA1", 100),
        (3, 2, DATED, "AAA1", 100),
        (4, 3, DATED, "AAA1X", 50),
        (5, 4, DATED, "BBB1", 80),
    ],
    "heavy_billing_keys": [("po_number", "PO1", 9), ("site", "AAA1", 8)],
    "billing_adjustments": [
        (1, "AAA1", "PO1", 1, 100, 90, -10),
        (3, "AAA1X", "PO1", 1, 50, 0, -50),
        (3, "AAA1X", "PO2", 0, 0, 50, 50),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("month"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, tables):
    def run_report(name):
        return to_multiset(
            getattr(billwright, name)(spark, tables, **OPTIONS.get(name, {}))
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(results, name):
    assert results[name].result() == to_multiset(EXPECTED[name])


def test_control_totals_fail_when_upload_drops_a_row(spark, tables, monkeypatch):
    monkeypatch.setattr(
        "billwright.plans.month.upload_rows",
        lambda *args: upload_rows(*args).filter("site != 'AAA1X'"),
    )
    with pytest.raises(UnbalancedTotalsError, match="PO PO1 .* uploaded_total 200"):
        billwright.control_totals(spark, tables)


def test_stranded_invoices_are_not_uploaded(spark, medium_tables):
    stranded_df = billwright.stranded_invoices(spark, medium_tables)
    uploaded_df = billwright.invoice_disposition(spark, medium_tables).filter(
        "outcome = 'uploaded'"
    )
    assert (
        stranded_df.count() > 0
        and stranded_df.join(uploaded_df, "internal_id").count() == 0
    )
