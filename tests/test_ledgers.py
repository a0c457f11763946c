"""Tests for tables that persist across runs."""

from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

import billwright
from billwright import BillingMonth, Settings, latest, schemas
from billwright.jobs import ledgers
from billwright.jobs.backfill import MonthlyTotals
from billwright.layout import Layout
from billwright.operators import joins
from billwright.sources.inputs import get_input_paths
from billwright.storage.tables import KeyedTable
from tests.builders import (
    DELIVERED_AT,
    EXPORTED_AT,
    make_file_row,
    invoice,
    make_invoice_csv,
    po_line,
    make_po_workbook,
    make_site_report,
    write_tables,
)
from tests.support import to_multiset, get_file_mtimes, create_df

PAIRS = Layout("pairs", [("k", "string", "Key"), ("v", "bigint", "Value")])


def test_upserts_are_preserved_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS, ["k"], fold_after=2)
    assert table.read().isEmpty()
    expected = {}
    for value, keys in enumerate(["ab", "bc", ["c", None], "", [None, "a"]]):
        table.upsert(create_df(spark, PAIRS.ddl, [(key, value) for key in keys]))
        expected |= dict.fromkeys(keys, value)
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert table.record["made_of"] == [4, 5]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS, ["k"])
    table.replace(create_df(spark, PAIRS.ddl, [("0", 0)]))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "string(id) AS k", "if(id = 7, raise_error('lost'), 1L) AS v"
    )

    for write in (table.upsert, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().collect() == [("0", 0)]

    table.upsert(create_df(spark, PAIRS.ddl, [("1", 1)]))
    assert to_multiset(table.read()) == to_multiset([("0", 0), ("1", 1)])


def test_ledger_keeps_latest_valid_record_per_invoice(spark, tmp_path):
    newer_invoices = [
        invoice(1, "$5", po_number=""),
        invoice(2, "#REF!"),
        invoice(6, "$6"),
    ]
    tables = write_tables(
        tmp_path / "in",
        invoices=[invoice(number) for number in range(1, 6)],
        invoice_files=[
            make_file_row("later.csv", make_invoice_csv(newer_invoices)),
            make_file_row(
                "earlier.csv",
                make_invoice_csv([invoice(3, "$999")]),
                EXPORTED_AT - timedelta(1),
            ),
            make_file_row(
                "tied.csv",
                make_invoice_csv([invoice(4, ""), invoice(5, po_number="PO2")]),
                EXPORTED_AT,
            ),
        ],
    )
    expected = [
        (1, None, 5),
        (5, "PO2", 100),
        (6, "PO1", 6),
        *((n, "PO1", 100) for n in (2, 3, 4)),
    ]
    for _ in range(2):
        ledger_df = billwright.upsert_invoice_ledger(
            spark, tables, str(tmp_path / "out")
        )
        assert to_multiset(
            ledger_df.select("internal_id", "po_number", "total")
        ) == to_multiset(expected)
    stored_df = ledgers.get_invoice_ledger(spark, str(tmp_path / "out")).read()
    assert stored_df.columns == schemas.TYPED_INVOICES.names


def test_invoice_upserts_are_order_independent(spark, odd_tables, tmp_path):
    typed_df = BillingMonth(spark, odd_tables).stored("typed")
    halves = [
        typed_df.filter(f"pmod(hash(site, total), 2) = {bucket}") for bucket in (0, 1)
    ]

    def sort_key(row):
        values = (
            row.exported_at,
            row.total,
            row.po_number,
            row.site,
            row.document_number,
            *row,
        )
        return [(value is not None, value) for value in values]

    latest_by_id = {
        row.internal_id: row for row in sorted(typed_df.collect(), key=sort_key)
    }
    for name, batches in [("forward", halves), ("backward", halves[::-1])]:
        ledger = ledgers.get_invoice_ledger(spark, str(tmp_path / name))
        for batch_df in batches:
            ledgers.upsert_invoices(ledger, batch_df)
        assert to_multiset(ledger.read()) == to_multiset(latest_by_id.values())


def test_refresh_replaces_all_lines_of_downloaded_pos(spark, tmp_path):
    tables = write_tables(
        tmp_path / "in",
        po_lines=[
            po_line(po_number=po) for po in ("NEWER", "NEWER", "EMPTIED", "CUT", "KEPT")
        ],
        po_workbooks=[
            make_file_row("NEWER.xlsx", make_po_workbook(po_line(available="5"))),
            make_file_row("ADDED.xlsx", make_po_workbook(po_line(available="6"))),
            make_file_row("EMPTIED.xlsx", make_po_workbook()),
            make_file_row("CUT.xlsx", b"PK"),
            make_file_row("archive/KEPT.xlsx", make_po_workbook()),
        ],
    )
    expected = [
        ("NEWER", 5, True),
        ("ADDED", 6, True),
        ("CUT", 1000, False),
        ("KEPT", 1000, False),
    ]
    for _ in range(2):
        lines_df = billwright.refresh_po_lines(spark, tables, str(tmp_path / "out"))
        assert to_multiset(
            lines_df.select("po_number", "available", "refreshed")
        ) == to_multiset(expected)
    report_path = latest(spark, f"{tmp_path}/out/unreadable_files").path
    assert [
        row.file_path
        for row in spark.read.parquet(f"{report_path}/rows.parquet").collect()
    ] == ["CUT.xlsx"]


def test_recheck_funds_matches_diff_of_full_recomputations(spark, medium_tables):
    loaded_df = billwright.po_load_manifest(spark, medium_tables).filter("loaded")
    before = BillingMonth(spark, medium_tables)
    unchanged_df = before.sheet_rows.join(
        loaded_df.selectExpr("file_path AS src_file"), "src_file", "left_anti"
    )
    refreshed_df = schemas.PO_SHEET_ROWS.select(
        billwright.ingest_po_workbooks(spark, medium_tables)
    )
    after = BillingMonth(
        spark,
        get_input_paths(medium_tables)
        | {"po_lines": unchanged_df.unionByName(refreshed_df)},
    )
    old_balances = {row[:2]: row for row in before.balances.collect()}
    expected = [
        (
            *new_row[:2],
            new_row.pooled_total,
            old_balances[new_row[:2]].available,
            new_row.available,
        )
        + ("now_funded" if new_row.within_budget else "now_short",)
        for new_row in after.balances.collect()
        if new_row.within_budget != old_balances[new_row[:2]].within_budget
    ]
    assert {row[-1] for row in expected} == {"now_funded", "now_short"}
    assert to_multiset(billwright.recheck_funds(spark, medium_tables)) == to_multiset(
        expected
    )


def test_site_reports_are_upserted_into_site_master(spark, tmp_path):
    master = [
        ("A", "Depot", "East"),
        ("A", "Yard", None),
        ("B", None, "East"),
        ("C", None, None),
    ]
    master += [("D", "Depot", None), (None, "Depot", None)]
    tables = write_tables(
        tmp_path / "in",
        site_master=[
            dict(zip(("site", "site_type", "district"), row)) for row in master
        ],
        site_workbooks=[
            make_file_row(
                "z.xlsx",
                make_site_report(["A", "Old", "Old"]),
                DELIVERED_AT - timedelta(1),
            ),
            make_file_row(
                "a.xlsx", make_site_report(["A", None, "East"], ["B", "Lost"], ["C"])
            ),
            make_file_row(
                "b.xlsx", make_site_report(["B", "Lab"], ["B", "Lost"], ["a", "Lab"])
            ),
        ],
    )
    expected = [
        ("A", "Depot", "East", "unchanged"),
        ("B", "Lab", "East", "updated"),
        ("C", None, None, "unchanged"),
        ("D", "Depot", None, "unchanged"),
        ("a", "Lab", None, "inserted"),
    ]
    for _ in range(2):
        assert to_multiset(
            billwright.upsert_site_master(spark, tables, str(tmp_path / "out"))
        ) == to_multiset(expected)


def test_mark_sent_updates_documents_once_and_reports_unmatched_records(
    spark, tmp_path
):
    def make_tracking_df(*pairs):
        return create_df(
            spark,
            schemas.TRACKING.ddl,
            [(source, "Sent", "", target) for source, target in pairs],
        )

    documents_df = create_df(
        spark, "document_number string", [("A",), ("A",), ("B",), ("C",), (None,)]
    )
    first_date = date(2024, 3, 15)
    second_date = date(2024, 3, 16)
    ledger = ledgers.get_tracking_ledger(spark, str(tmp_path))
    ledgers.add_documents(ledger, documents_df)

    unmatched_df = ledgers.mark_sent(
        ledger, make_tracking_df(("A", "N2"), ("A", "N1"), ("X", "N3")), first_date
    )
    ledgers.add_documents(ledger, documents_df)
    ledgers.mark_sent(ledger, make_tracking_df(("A", "N0"), ("B", "N4")), second_date)

    assert [row.document_number for row in unmatched_df.collect()] == ["X"]
    assert to_multiset(ledger.read()) == to_multiset(
        [
            ("A", "Sent", first_date, "N1"),
            ("B", "Sent", second_date, "N4"),
            ("C", None, None, None),
        ]
    )


def test_mark_sent_prefilters_ledger_before_joining(spark, tmp_path, monkeypatch):
    ledger = ledgers.get_tracking_ledger(spark, str(tmp_path))
    ledgers.add_documents(
        ledger, spark.range(5000).selectExpr("string(id) AS document_number")
    )
    tracking_df = create_df(
        spark, schemas.TRACKING.ddl, [(n, "Sent", "", "N1") for n in ("7", "X", None)]
    )
    join_spy = Mock(wraps=joins._routed)
    monkeypatch.setattr(joins, "_routed", join_spy)

    unmatched_df = ledgers.mark_sent(ledger, tracking_df, date(2024, 3, 15))

    # Exclude the broadcast join on Bloom filter blocks; any other join may shuffle its inputs.
    join_inputs = [
        call.args[0] for call in join_spy.call_args_list if call.args[1] != ["block"]
    ]
    assert max(df.count() for df in join_inputs) < 50
    assert to_multiset(unmatched_df) == to_multiset([("X", "Sent"), (None, "Sent")])
    assert to_multiset(ledger.read().dropna()) == to_multiset(
        [("7", "Sent", date(2024, 3, 15), "N1")]
    )
    assert ledger.read().count() == 5000


def test_rebuilding_a_month_replaces_only_that_month(spark, small_tables, tmp_path):
    all_rows = billwright.backfill_billing_months(
        spark, small_tables, str(tmp_path)
    ).collect()
    mtimes_before = get_file_mtimes(tmp_path)
    table = MonthlyTotals(spark, str(tmp_path))
    january = Settings(run_date=date(2024, 2, 15))

    table.rebuild_month(
        BillingMonth(spark, small_tables, replace(january, parent_codes=("NONE",)))
    )
    other_month_rows = [
        row for row in all_rows if row.billing_month != january.month_start
    ]
    assert len(other_month_rows) < len(all_rows)
    assert to_multiset(table.read()) == to_multiset(other_month_rows)

    table.rebuild_month(BillingMonth(spark, small_tables, january))
    assert to_multiset(table.read()) == to_multiset(all_rows)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
