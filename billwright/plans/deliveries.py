"""Ingest incremental deliveries of invoice exports and site reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwright import schemas
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join
from billwright.plans.invoices import ParsedInvoices
from billwright.settings import Settings
from billwright.sources.csv import CsvScan
from billwright.sources.workbooks import SheetSpec, WorkbookScan, scan_workbooks


def validate_records(exports: CsvScan) -> DataFrame:
    """Parse records as invoices, setting ``reason`` and the raw ``record`` on rejected rows."""
    reason_expr = """CASE
        WHEN NOT fits_header THEN 'The record and the header differ in their number of fields'
        WHEN NOT well_formed THEN 'Malformed ' || array_join(raw.malformed_columns, ', ')
    END"""
    return ParsedInvoices(exports.records).screened.selectExpr(
        "src_file",
        "src_row",
        *schemas.INVOICE.names,
        "modified_at AS exported_at",
        *(name for name in exports.records.columns if name == schemas.EXTRAS.name),
        f"{reason_expr} AS reason",
        "if(fits_header AND well_formed, NULL, record) AS record",
    )


def get_valid_invoices(validated: DataFrame) -> DataFrame:
    """Return the typed invoices that passed validation."""
    return validated.filter("reason IS NULL").drop("src_row", "reason", "record")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the source location, rejection reason and raw content of each rejected record."""
    return validated.filter("reason IS NOT NULL").select(
        "src_file", "src_row", "reason", "record"
    )


def build_file_manifest(exports: CsvScan, validated: DataFrame) -> DataFrame:
    """Return each export file's load status with its valid and rejected record counts."""
    counts = aggregate(
        validated.withColumnRenamed("src_file", "file_path"),
        ["file_path"],
        invoice_count="count_if(reason IS NULL)",
        refused_count="count(reason)",
    )
    return lookup_join(exports.files, counts, ["file_path"]).fillna(0)


def scan_site_reports(files: DataFrame, settings: Settings) -> WorkbookScan:
    """Read site reports, skipping the banner above the header and requiring the site column."""
    required_headers = [schemas.SITE_CODE.header]
    spec = SheetSpec(
        schemas.SITE_SHEET, settings.site_header_row, required=required_headers
    )
    return scan_workbooks(files, spec)


def get_reported_sites(reports: WorkbookScan) -> DataFrame:
    """Return the site report rows with a non-null site."""
    return reports.rows.filter("site IS NOT NULL")
