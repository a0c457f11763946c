"""Tests for a month's follow-up upload, against hand-computed results and the reference SQL."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import billwright
from billwright import MonthlyRun, latest, schemas
from billwright.plain_sql import build_sql_statement
from billwright.sources.csv import read_csv
from tests.builders import write_table, write_tables
from tests.small_month import TABLES
from tests.support import (
    to_multiset,
    run_reference_sql,
    connect_duckdb,
    get_file_mtimes,
    read_raw_csv_rows,
    read_workbook_rows,
)

# Invoice 20 is new and takes the next number, 8 has a corrected date, and 9's site is now listed.
SECOND_UPLOAD = [
    ("AAA1", "PO1", 1, "CON2", "03/01/2024", 4, 1, 30),
    ("CCC1", "PO3", 2, "INV7 + INV8", "03/01/2024", 1, 2, 30),
    ("GONE", "PO1", 3, "INV9", "03/01/2024", 5, 1, 7),
]


@pytest.fixture
def tables(tmp_path):
    return write_tables(tmp_path / "in", **TABLES)


def test_follow_up_writes_outputs_and_is_stable_on_rerun(spark, tables, tmp_path):
    output_dir = str(tmp_path / "out")
    assert to_multiset(
        billwright.follow_up_billing_run(spark, tables, output_dir)
    ) == to_multiset(SECOND_UPLOAD)

    published_dir = latest(spark, f"{output_dir}/follow-up").path
    header, lines = read_workbook_rows(f"{published_dir}/build_upload.xlsx")
    assert header == schemas.UPLOAD.headers
    assert [line["Invoice Number"] for line in lines] == [
        row[3] for row in SECOND_UPLOAD
    ]
    tracking_rows = read_csv(
        spark, f"{published_dir}/tracking_records.csv", schemas.TRACKING
    ).collect()
    assert sorted(row.source_number for row in tracking_rows) == [
        "INV20",
        "INV7",
        "INV8",
        "INV9",
    ]
    unsent_rows = read_workbook_rows(f"{published_dir}/still_unsent.xlsx")[1]
    assert {int(row["Internal ID"]): row["Reason"] for row in unsent_rows} == {
        **dict.fromkeys([4, 5, 6, 11], "funding"),
        21: "number_already_sent",
    }

    # Without balances, a recomputed first upload would be empty, so the stored one must be used.
    write_table(f"{tables}/po_lines.parquet", "po_lines", [])
    assert to_multiset(
        billwright.follow_up_billing_run(spark, tables, output_dir)
    ) == to_multiset(SECOND_UPLOAD)


def test_follow_up_reads_first_run_output_without_modifying_it(spark, tables, tmp_path):
    run = MonthlyRun(spark, tables, str(tmp_path / "run"))
    run.start(stages=[1, 2, 3, 5])
    mtimes_before = get_file_mtimes(run.folder)
    write_table(f"{tables}/po_lines.parquet", "po_lines", [])

    assert to_multiset(
        billwright.follow_up_billing_run(spark, tables, run.folder)
    ) == to_multiset(SECOND_UPLOAD)
    assert mtimes_before.items() <= get_file_mtimes(run.folder).items()


@pytest.fixture(scope="module")
def sample(medium_tables, tmp_path_factory):
    """Return the latest version of each sample invoice and the set of uploaded invoice IDs."""
    exported_rows = pq.read_table(f"{medium_tables}/invoices.parquet").to_pylist()
    combined_tables = write_tables(
        tmp_path_factory.mktemp("versions"),
        invoices=[*exported_rows, *read_raw_csv_rows(medium_tables)],
    )
    sort_cols = ["exported_at", "total", "po_number", "site", *schemas.INVOICE.names]
    dedup_sql = f"""SELECT * FROM ({build_sql_statement("normalize_invoices")}) QUALIFY row_number() OVER (
        PARTITION BY internal_id ORDER BY {", ".join(f"{name} DESC" for name in sort_cols)}) = 1"""
    dispositions = run_reference_sql(medium_tables, "invoice_disposition")
    uploaded_ids = {row[0] for row in dispositions if row[2] == "uploaded"}
    return (
        pa.table(connect_duckdb(combined_tables).sql(dedup_sql).arrow()).to_pylist(),
        uploaded_ids,
    )


def test_follow_up_matches_reference_sql_on_updated_inputs(
    spark, medium_tables, sample, tmp_path
):
    def collect_rows(job):
        return [row.asDict() for row in job(spark, medium_tables).collect()]

    latest_invoices, uploaded_ids = sample
    used_numbers = {row[1] for row in run_reference_sql(medium_tables, "build_upload")}
    mappings = pq.read_table(f"{medium_tables}/consolidation_map.parquet").to_pylist()
    string_cols = schemas.INVOICE.names[1:]
    updated_tables = write_tables(
        tmp_path,
        invoices=[
            row
            | {name: str(row[name]) for name in string_cols if row[name] is not None}
            for row in latest_invoices
            if row["internal_id"] not in uploaded_ids
        ],
        site_master=collect_rows(billwright.upsert_site_master),
        site_aliases=pq.read_table(f"{medium_tables}/site_aliases.parquet").to_pylist(),
        po_lines=collect_rows(billwright.ingest_po_workbooks),
        consolidation_map=[
            row for row in mappings if row["consolidated_number"] not in used_numbers
        ],
    )
    compared_cols = [
        "invoice_number",
        "po_number",
        "invoice_date",
        "po_line_number",
        "invoice_amount",
    ]
    lines = (
        connect_duckdb(updated_tables)
        .sql(build_sql_statement("build_upload"))
        .select(*compared_cols)
        .fetchall()
    )
    expected = [line for line in lines if line[0] not in used_numbers]

    follow_up_df = billwright.follow_up_billing_run(spark, medium_tables)

    assert (
        to_multiset(follow_up_df.select(*compared_cols))
        == to_multiset(expected)
        != to_multiset([])
    )
    sorted_numbers = sorted({line[0] for line in expected})
    assert all(
        sorted_numbers[row.sequence_number - 1] == row.invoice_number
        for row in follow_up_df.collect()
    )


def test_adjustments_reconcile_uploaded_totals_with_amounts_due(
    spark, medium_tables, sample
):
    latest_invoices, uploaded_ids = sample
    balance_by_po = Counter()
    for row in latest_invoices:
        balance_by_po[row["po_number"]] += (row["total"] or 0) * (
            row["internal_id"] in uploaded_ids
        )
    for po_number, *_, uploaded_total in run_reference_sql(
        medium_tables, "control_totals"
    ):
        balance_by_po[po_number] -= uploaded_total
    assert any(balance_by_po.values())
    for row in billwright.billing_adjustments(spark, medium_tables).collect():
        balance_by_po[row.po_number] -= row.adjustment
    assert not any(balance_by_po.values())
