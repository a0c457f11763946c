"""Tests for ingesting delivered files. All corrupt files used here are synthetic."""

import html
import io
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from zipfile import ZipFile, is_zipfile

import pyarrow.parquet as pq
import pytest

import billwright
from billwright import Settings, latest, schemas
from billwright.errors import InputError
from tests.builders import (
    make_csv_text,
    make_file_row,
    invoice,
    make_invoice_csv,
    po_line,
    make_po_workbook,
    make_site_report,
    make_workbook,
    write_tables,
)
from tests.support import (
    to_multiset,
    run_reference_sql,
    read_raw_csv_rows,
    read_workbook_rows,
)

PO_FILES = {
    "PO1.5.xlsx": make_po_workbook(po_line(), {}, po_line(" DEF2X", "12", number=2.5)),
    "PO2.xlsx": make_workbook(
        [["Memo", "Item Amount"], [], ["only a memo"], [None, "Available: $7"]]
    ),
    "PO3.xlsx": make_po_workbook(),
    "_PO7.xlsx": make_po_workbook(po_line(available="8")),
    "._PO7.xlsx": b"\x00\x05",
    "cut.xlsx": make_po_workbook(po_line())[:300],
    "empty.xlsx": b"",
    "~$PO2.xlsx": b"<html>",
    "PO4.xlsx.tmp": make_po_workbook(po_line()),
    "PO5.XLSX": make_po_workbook(po_line()),
    "archive/PO6.xlsx": make_po_workbook(po_line()),
}


@pytest.fixture(params=["packed in a table", "as files in a folder"])
def source_of(request, tmp_path):
    def make_source(table_name, files):
        if "table" in request.param:
            rows = [make_file_row(path, content) for path, content in files.items()]
            return write_tables(tmp_path / "in", **{table_name: rows})
        for path, content in files.items():
            target = tmp_path / "in" / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return {table_name: tmp_path / "in"}

    return make_source


def published(spark, output_dir, table_name):
    return spark.read.parquet(
        f"{latest(spark, str(output_dir)).path}/{table_name}.parquet"
    )


def test_po_ingestion_produces_lines_and_manifest(spark, source_of, tmp_path):
    source = source_of("po_workbooks", PO_FILES)

    lines_df = billwright.ingest_po_workbooks(spark, source, str(tmp_path / "out"))

    assert to_multiset(
        lines_df.select("po_number", "src_row", "po_line", "site_name", "available")
    ) == to_multiset(
        [
            ("PO1.5", 2, 1, "ABC1", 1000),
            ("PO1.5", 4, None, "DEF2X", 12),
            ("PO2", 2, None, None, None),
            ("PO2", 3, None, None, 7),
            ("_PO7", 2, 1, "ABC1", 8),
        ]
    )
    manifest_df = billwright.po_load_manifest(spark, source)
    assert to_multiset(manifest_df) == to_multiset(
        published(spark, tmp_path / "out", "po_load_manifest")
    )
    assert to_multiset(
        manifest_df.selectExpr("po_number", "loaded", "line_count", "error != ''")
    ) == to_multiset(
        [("PO1.5", True, 2, None), ("PO2", True, 2, None), ("PO3", True, 0, None)]
        + [("_PO7", True, 1, None)]
        + [
            (po_number, False, None, True)
            for po_number in ("cut", "empty", "~$PO2", "._PO7")
        ]
    )


def test_po_ingestion_fails_when_no_workbook_loads(spark, source_of):
    with pytest.raises(InputError, match="No purchase order workbook"):
        billwright.ingest_po_workbooks(
            spark, source_of("po_workbooks", {"PO1.xlsx": b"<html>"})
        )


def test_manifest_line_counts_match_ingested_lines(spark, medium_tables):
    line_counts_df = (
        billwright.ingest_po_workbooks(spark, medium_tables).groupBy("src_file").count()
    )
    manifest_df = billwright.po_load_manifest(spark, medium_tables).filter(
        "line_count > 0"
    )
    assert to_multiset(manifest_df.select("file_path", "line_count")) == to_multiset(
        line_counts_df
    )


def test_site_ingestion_skips_banner_rows(spark, source_of, tmp_path):
    files = {
        "a.xlsx": make_site_report(
            ["007", "Depot", " East", 43807.75, 4e4],
            [None, "No site"],
            ["007", None, None, "43807", "400"],
            ["X", None, None, 1e300, 12.5],
        ),
        "b.xlsx": make_site_report(["West", "B1"], headers=["District", "Site Code"]),
        "no banner.xlsx": make_workbook([["Site Code"], *[["C1"]] * 9]),
        "cut.xlsx": make_site_report(["D1"])[:200],
    }
    source = source_of("site_workbooks", files)

    sites_df = billwright.ingest_site_workbooks(spark, source, str(tmp_path / "out"))

    assert to_multiset(sites_df.drop("modified_at")) == to_multiset(
        [
            ("a.xlsx", 1, "007", "Depot", " East", date(2019, 12, 8), 40_000),
            ("a.xlsx", 3, "007", None, None, None, None),
            ("a.xlsx", 4, "X", None, None, None, None),
            ("b.xlsx", 1, "B1", None, "West", None, None),
        ]
    )
    skipped_df = published(spark, tmp_path / "out", "files").filter("NOT loaded")
    errors = dict(skipped_df.select("file_path", "error").collect())
    assert errors.keys() == {"no banner.xlsx", "cut.xlsx"}
    assert "row 7 lacks 'Site Code'" in errors["no banner.xlsx"]
    no_banner_df = billwright.ingest_site_workbooks(
        spark, source, settings=Settings(site_header_row=1)
    )
    assert to_multiset(no_banner_df.select("site")) == to_multiset([("C1",)] * 9)


def test_invoice_ingestion_resolves_columns_by_header_per_file(
    spark, source_of, tmp_path
):
    special_chars = ' a "b",\r\n\r\nc\\'
    headers = schemas.INVOICE.headers
    cells = [invoice(3)[name] for name in schemas.INVOICE.names]
    files = {
        "plain.csv": make_invoice_csv(
            [invoice(1, description=special_chars), invoice("x"), invoice(9, "abc")]
        ),
        "_bom.csv": "\N{BYTE ORDER MARK}\r\n"
        + make_invoice_csv([invoice(2, description="")], "\r\n"),
        "reordered.csv": make_csv_text(
            [
                ["Memo", *headers[::-1]],
                ["", *cells[::-1]],
                [],
                cells,
                ["", *cells[::-1], ""],
            ]
        ).rstrip("\n"),
        "narrow.csv": make_csv_text([headers[1:], cells[1:]]),
        "header.csv": make_csv_text([headers]),
        "empty.csv": "",
    }

    source = source_of("invoice_files", files)
    output_dir = tmp_path / "out"
    invoices_df = billwright.ingest_invoice_files(spark, source, str(output_dir))

    assert to_multiset(
        invoices_df.select("src_file", "internal_id", "total", "description")
    ) == to_multiset(
        [
            ("plain.csv", 1, 100, special_chars),
            ("_bom.csv", 2, 100, None),
            ("reordered.csv", 3, 100, "Cleaning"),
        ]
    )
    rejected_df = published(spark, output_dir, "files").filter("NOT loaded")
    errors = dict(rejected_df.select("file_path", "error").collect())
    assert errors.keys() == {"narrow.csv", "empty.csv"}
    assert errors["narrow.csv"] == "The header lacks Internal ID"
    quarantine_df = published(spark, output_dir, "quarantine").selectExpr(
        "src_file", "src_row", "left(reason, 21)"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [
            ("plain.csv", 2, "Malformed internal_id"),
            ("plain.csv", 3, "Malformed subtotal, t"),
            ("reordered.csv", 2, "The record and the he"),
            ("reordered.csv", 3, "The record and the he"),
        ]
    )
    assert to_multiset(
        billwright.invoice_file_manifest(spark, source).drop("error")
    ) == to_multiset(
        [
            ("plain.csv", True, 1, 2),
            ("_bom.csv", True, 1, 0),
            ("reordered.csv", True, 1, 2),
            ("narrow.csv", False, 0, 0),
            ("header.csv", True, 0, 0),
            ("empty.csv", False, 0, 0),
        ]
    )


def test_invoice_ingestion_matches_python_csv_reader(spark, medium_tables, tmp_path):
    reference_tables = write_tables(
        tmp_path, invoices=list(read_raw_csv_rows(medium_tables))
    )
    invoices_df = billwright.ingest_invoice_files(spark, medium_tables).drop("src_file")
    assert to_multiset(invoices_df) == run_reference_sql(
        reference_tables, "normalize_invoices"
    )


def parse_cells_with_regex(content, header_row):
    """Yield the rows below a sample workbook's header, parsing the XML with regexes only."""
    if not is_zipfile(io.BytesIO(content)):
        return
    with ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = {}
    cell_pattern = r'(?s)<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>'
    for column, row_number, attributes, body in re.findall(
        cell_pattern, parts[f"xl/{target}"]
    ):
        body = shared_strings[int(body[3:-4])] if 't="s"' in attributes else body
        text = html.unescape(re.sub("<.*?>", "", body))
        rows.setdefault(int(row_number), {})[column] = (
            text if " t=" in attributes else int(text)
        )
    header = rows.get(header_row, {})
    for row_number, row in rows.items():
        if row_number > header_row:
            yield row_number - header_row, {
                header.get(column): row[column] for column in row
            }


def test_workbook_ingestion_matches_independent_parser(spark, medium_tables, tmp_path):
    sheet_rows = [
        {"src_file": file["file_path"], "src_row": src_row}
        | {name: row.get(header) for name, _, header in schemas.PO_SHEET}
        for file in pq.read_table(f"{medium_tables}/po_workbooks.parquet").to_pylist()
        if re.fullmatch(r"[^/]*\.xlsx", file["file_path"])
        for src_row, row in parse_cells_with_regex(file["file_bytes"], 1)
    ]
    lines_df = billwright.ingest_po_workbooks(spark, medium_tables)
    expected_lines = [row.values() for row in sheet_rows if row["src_row"] > 1]
    assert to_multiset(schemas.PO_SHEET_ROWS.select(lines_df)) == to_multiset(
        expected_lines
    )
    refreshed_df = billwright.refresh_po_lines(spark, medium_tables).filter("refreshed")
    reference_tables = write_tables(tmp_path, po_lines=sheet_rows)
    assert to_multiset(refreshed_df.drop("refreshed")) == run_reference_sql(
        reference_tables, "parse_po_lines"
    )

    def parse_excel_date(cell):
        return date(1899, 12, 30) + timedelta(cell) if isinstance(cell, int) else None

    expected_sites = [
        (
            file["file_path"],
            src_row,
            file["modified_at"],
            row["Site Code"],
            row.get("Site Type"),
        )
        + (
            row.get("District"),
            parse_excel_date(row.get("Opened")),
            row.get("Floor Area"),
        )
        for file in pq.read_table(f"{medium_tables}/site_workbooks.parquet").to_pylist()
        for src_row, row in parse_cells_with_regex(file["file_bytes"], 7)
        if "Site Code" in row
    ]
    assert to_multiset(
        billwright.ingest_site_workbooks(spark, medium_tables)
    ) == to_multiset(expected_sites)


def test_exception_workbooks_contain_each_rejected_row_once(
    spark, odd_tables, tmp_path
):
    columns = [
        *schemas.PREPARED.names,
        "site_total",
        "pooled_total",
        "available",
        "accepted",
    ]
    checked_rows = [
        dict(zip(columns, row))
        for row in run_reference_sql(odd_tables, "checked_invoices").elements()
    ]
    rejected_rows = [row for row in checked_rows if not row["accepted"]]
    billwright.export_exception_workbooks(
        spark, odd_tables, str(tmp_path), Settings(rows_per_workbook=5)
    )

    manifest_df = billwright.export_exception_workbooks(
        spark, odd_tables, str(tmp_path), Settings(rows_per_workbook=40)
    )

    expected = []
    for group in {row["billing_group"] for row in rejected_rows}:
        totals = [
            row["total"] or 0 for row in rejected_rows if row["billing_group"] == group
        ]
        expected.append((group, len(totals), sum(totals)))
    assert to_multiset(manifest_df.drop("file_count")) == to_multiset(expected)
    workbook_dir = Path(latest(spark, str(tmp_path)).path, "workbooks")
    assert sum(row.file_count for row in manifest_df.collect()) == len(
        list(workbook_dir.iterdir())
    )
    written_rows = [
        (int(row["Internal ID"]), row.get("Description"), Decimal(row.get("Total", 0)))
        for row in read_workbook_rows(workbook_dir)[1]
    ]
    assert to_multiset(written_rows) == to_multiset(
        [
            (row["internal_id"], row["description"], row["total"] or 0)
            for row in rejected_rows
        ]
    )
