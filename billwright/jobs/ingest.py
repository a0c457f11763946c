"""Ingestion jobs for input folders. Invalid files are reported without failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.plans import deliveries, purchase_orders
from billwright.plans.month import BillingMonth
from billwright.session import background
from billwright.settings import DEFAULTS, Settings
from billwright.sources.csv import scan_csv_files
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.scratch import checkpoint
from billwright.storage.versions import publish_version


def ingest_po_workbooks(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 2: load a folder of PO workbooks into one table of lines with PO, site and balance.

    Also writes the load manifest. Fails if no workbook can be loaded.
    """
    month = BillingMonth(spark, source, settings)
    po_lines = purchase_orders.parse_lines(month.download.rows, settings)
    with publish_version(spark, output) as version, background(spark) as submit:
        submit(version.save, "po_load_manifest", month.load_manifest)
        saved_lines = version.save("po_lines", po_lines)
    return saved_lines.drop("modified_at", "site_key")


def po_load_manifest(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Report the load status and line count of each PO workbook."""
    po_scan = purchase_orders.scan_po_workbooks(Inputs(spark, source)["po_workbooks"])
    manifest = purchase_orders.load_manifest(po_scan)
    with publish_version(spark, output) as version:
        return version.save("po_load_manifest", manifest)


def ingest_invoice_files(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Load a folder of invoice CSV exports into one typed table, using each file's own header.

    Also writes each file's load status and quarantines rejected records with their reasons.
    """
    invoice_scan = scan_csv_files(
        Inputs(spark, source)["invoice_files"], schemas.INVOICE
    )
    validated = checkpoint(deliveries.validate_records(invoice_scan))
    with publish_version(spark, output) as version, background(spark) as submit:
        submit(version.save, "files", invoice_scan.files)
        submit(version.save, "quarantine", deliveries.get_rejected_records(validated))
        return version.save("invoices", deliveries.get_valid_invoices(validated))


def invoice_file_manifest(spark: SparkSession, source: InputSource) -> DataFrame:
    """Return the per-file load manifest for a folder of invoice exports, as a dry run."""
    invoice_scan = scan_csv_files(
        Inputs(spark, source)["invoice_files"], schemas.INVOICE
    )
    return deliveries.build_file_manifest(
        invoice_scan, deliveries.validate_records(invoice_scan)
    )


def ingest_site_workbooks(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load a folder of site reports into one typed table, skipping the banner above the header.

    Also writes each file's load status.
    """
    files = Inputs(spark, source)["site_workbooks"]
    reports = deliveries.scan_site_reports(files, settings).stored()
    with publish_version(spark, output) as version, background(spark) as submit:
        submit(version.save, "files", reports.files)
        return version.save("sites", deliveries.get_reported_sites(reports))
