"""Test the billing rules against hand-computed results. Each case uses its own purchase order."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

import billwright
from billwright import BillingMonth, Settings
from billwright.errors import MalformedInvoiceError, UnbalancedTotalsError
from tests.builders import alias, invoice, po_line, write_tables

INVOICES = [
    invoice(1, po_number="WINDOW", invoice_date="2/15/2024 23:59"),
    invoice(2, po_number="WINDOW", invoice_date="2/16/2024"),
    invoice(3, po_number="WINDOW", invoice_date="2024-03-15"),
    invoice(4, po_number="WINDOW", invoice_date="3/15/2024 9:00"),
    invoice(
        5,
        po_number="MONTH",
        contract_start="2/1/2024 8:00",
        contract_end="2024-02-29 17:00",
    ),
    invoice(6, po_number="MONTH", contract_end="2/28/2024"),
    invoice(7, po_number="PARENT", parent_account="Group : P1001"),
    invoice(8, po_number="PARENT", parent_account="p100"),
    invoice(9, "(-5)", po_number="MALFORMED"),
    invoice(10, "$0.10", po_number="EXACT"),
    invoice(11, "$0.20", po_number="EXACT"),
    invoice(12, po_number=None),
    invoice(13, "$100", "MUT1", "MUTUAL"),
    invoice(14, "$50", "MUT2", "MUTUAL"),
    invoice(15, "$100", "ANX1", "ONEWAY"),
    invoice(16, "$50", "HUB1", "ONEWAY"),
    invoice(17, site="ANX1", po_number="ZERO"),
    invoice(18, site="ANX1", po_number="UNKNOWN"),
    invoice(19, po_number="TWOLINES"),
    invoice(20, "$60", "ABC1", "WINGS"),
    invoice(21, "$60", "ABC1X1", "WINGS"),
    invoice(22, "$10", "ABC1", "BADWING"),
    invoice(23, "$200", "ABC1X1", "BADWING"),
    invoice(24, po_number="EQUAL"),
    invoice(25, po_number="EQUAL", description=None),
    invoice(25, po_number="EQUAL", description=None),
    invoice(26, po_number="REVIEW", description="PARKING LOT and quarterly sweeping"),
    invoice(27, po_number="DAYS"),
    invoice(28, po_number="DAYS", invoice_date="3/2/2024"),
    invoice(29, "$801", po_number="TAXED", subtotal="$800", tax_amount="$1"),
    invoice(30, "$5", po_number="ONLYTAX", subtotal="0", tax_amount="$5"),
    invoice(31, po_number="NOTAX", tax_amount="nan"),
    invoice(19, po_number="MOVED"),
]
WELL_FUNDED_POS = [
    "MUTUAL",
    "EQUAL",
    "REVIEW",
    "DAYS",
    "TAXED",
    "ONLYTAX",
    "NOTAX",
    "MOVED",
]
PO_LINES = [
    *(po_line(po_number=po_number) for po_number in WELL_FUNDED_POS),
    po_line("ABC1", "0.30", "EXACT"),
    po_line("HUB1", "500", "ONEWAY", number=4),
    po_line("ANX1", "0.00", "ZERO"),
    po_line("HUB1", "500", "ZERO"),
    po_line("ANX1", None, "UNKNOWN", number=7),
    po_line("HUB1", "500", "UNKNOWN"),
    po_line("ABC1", "500", "TWOLINES"),
    po_line("ABC1", "50", "TWOLINES"),
    po_line("ABC1", "100", "WINGS"),
    po_line("ABC1", "100", "BADWING"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        invoices=INVOICES,
        po_lines=PO_LINES,
        site_aliases=[
            alias("MUT1", "MUT2"),
            alias("MUT2", "MUT1"),
            alias("ANX1", "HUB1"),
            alias("ANX1", "MUT1"),
        ],
        consolidation_map=[
            {"group_key": "ABC1 - EQUAL", "consolidated_number": None},
            {"group_key": "ABC1 - EQUAL", "consolidated_number": "CON2"},
            {"group_key": "ABC1 - EQUAL", "consolidated_number": "CON0"},
            {"group_key": "ABC1 - WINGS", "consolidated_number": "CON1"},
            {"group_key": "ABC1X1 - WINGS", "consolidated_number": "CON1"},
        ],
    )


@pytest.fixture(scope="module")
def on_po(spark, tables):
    """Return a helper that selects columns from a BillingMonth table for one purchase order."""
    month = BillingMonth(spark, tables)
    month.adopt("listed", month.rolled_up("description", "document_number"))

    def select_by_po(table, po_number, *columns):
        rows = [
            row for row in month.stored(table).collect() if row.po_number == po_number
        ]
        values = sorted(tuple(row[name] for name in columns) for row in rows)
        return [value[0] for value in values] if len(columns) == 1 else values

    return select_by_po


@pytest.mark.parametrize(
    ("po_number", "kept"),
    [("WINDOW", [2, 3]), ("MONTH", [5]), ("PARENT", [7]), ("MALFORMED", [])],
)
def test_only_eligible_invoices_are_prepared(on_po, po_number, kept):
    assert on_po("prepared", po_number, "internal_id") == kept


def test_pools_totals_only_for_bidirectional_site_aliases(on_po):
    assert on_po("pooled", "MUTUAL", "site", "pooled_total") == [
        ("MUT1", 150),
        ("MUT2", 150),
    ]
    assert on_po("pooled", "ONEWAY", "site", "pooled_total") == [
        ("ANX1", 100),
        ("HUB1", 50),
    ]


@pytest.mark.parametrize(
    ("po_number", "verdicts"),
    [
        ("EXACT", [(Decimal("0.30"), True)] * 2),
        (None, [(None, False)]),
        ("MUTUAL", [(None, False)] * 2),
        ("ONEWAY", [(500, True)] * 2),
        ("ZERO", [(0, False)]),
        ("UNKNOWN", [(500, True)]),
        ("TWOLINES", [(50, False)]),
        ("WINGS", [(100, True)] * 2),
        ("BADWING", [(100, False)] * 2),
    ],
)
def test_funds_check_reports_balance_and_acceptance(on_po, po_number, verdicts):
    assert on_po("checked", po_number, "available", "accepted") == verdicts


def test_rollup_sums_equal_amounts_but_counts_duplicates_once(on_po):
    rollup_rows = on_po(
        "listed", "EQUAL", "total", "description", "document_number", "invoice_number"
    )
    assert rollup_rows == [(200, "Cleaning", "INV24 + INV25", "CON2")]


def test_invoice_id_rejected_on_one_po_is_not_billed_on_another(on_po):
    assert on_po("checked", "MOVED", "accepted") == [True]
    assert on_po("upload", "MOVED", "invoice_number") == []


def test_keyword_exceptions_are_uploaded_and_date_exceptions_are_not(on_po):
    assert on_po("exceptions", "REVIEW", "reason") == [
        "parking lot",
        "quarterly sweeping",
    ]
    assert on_po("upload", "REVIEW", "invoice_number") == ["INV26"]
    assert on_po("exceptions", "DAYS", "reason") == ["dates"]
    assert on_po("upload", "DAYS", "invoice_number") == []


def test_upload_line(on_po):
    columns = [
        "invoice_number",
        "invoice_description",
        "invoice_date",
        "service_end",
        "invoice_amount",
    ]
    assert on_po("upload", "EXACT", *columns) == [
        (
            "INV10 + INV11",
            "ABC1 Cleaning 02/01-02/29",
            "03/01/2024",
            "02/29/2024",
            Decimal("0.30"),
        )
    ]


def test_lines_with_same_invoice_number_share_sequence_number(on_po):
    assert on_po("upload", "WINGS", "sequence_number") == [1, 1]
    assert on_po("upload", "EQUAL", "sequence_number") == [2]


def test_po_line_prefers_own_site_and_falls_back_to_alias(on_po):
    assert on_po("upload", "UNKNOWN", "po_line_number") == [7]
    assert on_po("upload", "ONEWAY", "po_line_number") == [4, 4]


@pytest.mark.parametrize(
    ("po_number", "tax"),
    [
        ("TAXED", (Decimal("0.12"), 1, "YES")),
        ("ONLYTAX", (None, 5, "YES")),
        ("NOTAX", (None, None, "YES")),
        ("EXACT", (None, None, "NO")),
    ],
)
def test_tax_columns(on_po, po_number, tax):
    columns = ["line_tax_percentage", "line_tax_amount", "is_tax_applicable"]
    assert on_po("upload", po_number, *columns) == [tax]


def test_tracking_maps_source_invoices_to_portal_numbers(spark, tables):
    records = billwright.tracking_records(spark, tables).collect()
    source_to_portal = {row.source_number: row.portal_invoice_number for row in records}
    assert source_to_portal["INV10"] == source_to_portal["INV11"] == "INV10 + INV11"
    assert source_to_portal["INV24"] == source_to_portal["INV25"] == "CON2"
    assert source_to_portal["INV29"] == "INV29"
    assert source_to_portal.keys().isdisjoint({"INV19", "INV27"})


def test_upload_options(spark, tables):
    settings = Settings(
        hold_flagged=True, collapse_equal=True, payee_entity="O'Neil & Sons"
    )
    upload_by_po = {
        row.po_number: row
        for row in BillingMonth(spark, tables, settings).upload.collect()
    }
    assert "REVIEW" not in upload_by_po
    assert upload_by_po["EQUAL"].invoice_amount == 100
    assert upload_by_po["EQUAL"].payee_entity_name == "O'Neil & Sons"


def test_control_totals_detect_amounts_dropped_by_collapse_equal(spark, tables):
    with pytest.raises(UnbalancedTotalsError, match="PO (EQUAL|DAYS) does not balance"):
        billwright.control_totals(spark, tables, Settings(collapse_equal=True))


def test_run_date_window_and_parent_codes_are_configurable(spark, tables):
    settings = Settings(run_date=date(2024, 3, 16), window_days=1)
    prepared_df = BillingMonth(spark, tables, settings).prepared
    assert sorted(row.internal_id for row in prepared_df.collect()) == [3, 4]
    assert BillingMonth(
        spark, tables, replace(settings, parent_codes=("P2",))
    ).prepared.isEmpty()


def test_malformed_rows_are_quarantined_or_raise_in_strict_mode(
    spark, tables, tmp_path
):
    with pytest.raises(MalformedInvoiceError, match=r"Invoice 9 .* '\(-5\)'"):
        billwright.normalize_invoices(
            spark, tables, str(tmp_path), Settings(strict=True)
        )
    assert list(tmp_path.iterdir()) == []

    assert (
        billwright.normalize_invoices(spark, tables, str(tmp_path)).count()
        == len(INVOICES) - 1
    )
    published_path = billwright.latest(spark, str(tmp_path)).path
    (row,) = spark.read.parquet(
        f"{published_path}/invoices.parquet/state=quarantined"
    ).collect()
    assert (row.raw.total, row.raw.malformed_columns) == ("(-5)", ["subtotal", "total"])


@pytest.mark.parametrize(
    "wrong",
    [
        {"run_date": datetime(2024, 3, 15, 9)},
        {"parent_codes": "P100"},
        {"review_phrases": ("",)},
        {"window_days": -1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
