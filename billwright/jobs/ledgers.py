"""Tables that persist across runs, and the merge jobs that update them.

Each merge publishes a new table version, so the previous version stays readable if the merge
fails partway through. Merges are idempotent.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.functions.quoting import literal
from billwright.layout import Layout
from billwright.operators.aggregates import first_per_key, last_per_key
from billwright.operators.columns import project_to_layout
from billwright.operators.joins import lookup_join, semi_join
from billwright.operators.ordering import with_row_number
from billwright.plans import deliveries, purchase_orders
from billwright.plans.month import UPLOAD_INPUTS, BillingMonth
from billwright.plans.preparation import deduplicate_site_lookup
from billwright.session import background
from billwright.settings import DEFAULTS, Settings
from billwright.sources.csv import scan_csv_files
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.scratch import (
    checkpoint,
    resolve_output_folder,
    checkpoint_to_parquet,
)
from billwright.storage.tables import KeyedTable
from billwright.storage.versions import publish_version

STORED_PO_LINES = Layout(
    "stored PO lines", [*schemas.PO_LINES, ("refreshed", "boolean", "Refreshed")]
)
STORED_SITES = schemas.SITE_MASTER.without("row_id")
TRACKING_LEDGER = Layout(
    "tracking ledger",
    [
        schemas.DOCUMENT_NUMBER,
        ("invoice_sent", "string", "Invoice Sent"),
        ("sent_date", "date", "Invoice Sent Date"),
        ("portal_invoice_number", "string", "Portal Invoice Number"),
    ],
)

# Deduplication keeps the invoice version that sorts last by these columns. The remaining columns
# break ties, so the result is independent of merge order.
_VERSION_ORDER = ["exported_at", "total", "po_number", "site", "document_number"]


def get_invoice_ledger(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores the latest version of each invoice."""
    return KeyedTable(
        spark, f"{folder}/ledger", schemas.TYPED_INVOICES, ["internal_id"]
    )


def upsert_invoices(ledger: KeyedTable, typed: DataFrame) -> None:
    """Insert new invoices and update existing ones, unless the ledger has a later version."""
    versions = schemas.TYPED_INVOICES.select(typed)
    if ledger.exists():
        versions = checkpoint(versions)
        versions = versions.unionByName(semi_join(ledger.read(), versions, ledger.keys))
    ledger.upsert(get_latest_versions(versions))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate typed invoice rows, keeping the latest version of each invoice."""
    tiebreakers = [
        name
        for name in versions.columns
        if name not in ("internal_id", *_VERSION_ORDER)
    ]
    return last_per_key(versions, ["internal_id"], [*_VERSION_ORDER, *tiebreakers])


def get_all_versions(month: BillingMonth) -> DataFrame:
    """Return the union of typed rows from the invoice export and late-arriving files."""
    return schemas.TYPED_INVOICES.select(month.typed).union(
        _read_late_deliveries(month)
    )


def _read_late_deliveries(month: BillingMonth) -> DataFrame:
    invoice_scan = scan_csv_files(month.inputs["invoice_files"], schemas.INVOICE)
    valid_invoices = deliveries.get_valid_invoices(
        deliveries.validate_records(invoice_scan)
    )
    return schemas.TYPED_INVOICES.select(valid_invoices)


def upsert_invoice_ledger(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the export and then late-arriving files, keeping each invoice's latest version."""
    month = BillingMonth(spark, source, settings, ["invoices", "invoice_files"])
    ledger = get_invoice_ledger(spark, resolve_output_folder(spark, output))
    upsert_invoices(ledger, month.typed)
    upsert_invoices(ledger, _read_late_deliveries(month))
    return ledger.read().select(
        "internal_id", "exported_at", "document_number", "site", "po_number", "total"
    )


def refresh_po_lines(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge a newer download into the stored PO lines, replacing all lines of each loaded PO.

    The table is initialized from the sheet rows. Workbooks that fail to load are reported and
    their POs are left unchanged.
    """
    month = BillingMonth(spark, source, settings, ["po_lines", "po_workbooks"])
    folder = resolve_output_folder(spark, output)
    table = KeyedTable(
        spark, f"{folder}/po_lines", STORED_PO_LINES, ["src_file", "src_row"]
    )
    with background(spark) as submit:
        if not table.exists():
            submit(table.replace, month.lines.selectExpr("*", "false AS refreshed"))
        po_scan = purchase_orders.scan_po_workbooks(
            month.inputs["po_workbooks"]
        ).stored()
        submit(
            _publish_report,
            po_scan.files.filter("NOT loaded"),
            f"{folder}/unreadable_files",
        )
    table.replace(purchase_orders.upsert_po_lines(table.read(), po_scan, settings))
    return table.read()


def upsert_site_reports(sites: KeyedTable, reported_sites: DataFrame) -> None:
    """Upsert the latest report for each site. Nulls do not overwrite stored values."""
    sites.upsert(build_site_updates(sites.read(), reported_sites))


def build_site_updates(sites: DataFrame, reported_sites: DataFrame) -> DataFrame:
    """Return the latest reported row for each site, filling nulls from the stored values."""
    latest_reports = last_per_key(
        reported_sites, ["site"], ["modified_at", "src_file", "-src_row"]
    )
    return lookup_join(
        latest_reports, _select_previous_values(sites), ["site"]
    ).selectExpr(
        "site",
        "coalesce(site_type, earlier.site_type) AS site_type",
        "coalesce(district, earlier.district) AS district",
    )


def upsert_site_master(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge newer site reports into the site master and return each site with its change type."""
    site_master, files = Inputs(spark, source, settings).open(
        "site_master", "site_workbooks"
    )
    deduped_master = deduplicate_site_lookup(site_master)
    sites = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/sites", STORED_SITES, ["site"]
    )
    if not sites.exists():
        sites.replace(deduped_master)
    reports = deliveries.scan_site_reports(files, settings)
    upsert_site_reports(sites, deliveries.get_reported_sites(reports))
    change_type_expr = """CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier = struct(site_type, district) THEN 'unchanged'
        ELSE 'updated'
    END"""
    joined = lookup_join(
        sites.read(), _select_previous_values(deduped_master), ["site"]
    )
    return joined.selectExpr(*STORED_SITES.names, f"{change_type_expr} AS change")


def _select_previous_values(sites: DataFrame) -> DataFrame:
    return sites.selectExpr("site", "struct(site_type, district) AS earlier")


def get_tracking_ledger(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that tracks invoice documents and their sent dates."""
    return KeyedTable(spark, f"{folder}/ledger", TRACKING_LEDGER, ["document_number"])


def add_documents(ledger: KeyedTable, typed: DataFrame) -> None:
    """Insert document numbers that are not yet in the ledger as unsent."""
    documents = typed.select("document_number").dropna().distinct()
    if ledger.exists():
        documents = lookup_join(documents, ledger.read(), ledger.keys, "left_anti")
    ledger.upsert(
        project_to_layout(
            documents, TRACKING_LEDGER, {"document_number": "document_number"}
        )
    )


def mark_sent(ledger: KeyedTable, records: DataFrame, sent_date: date) -> DataFrame:
    """Mark unsent documents that match a tracking record as sent; return the unmatched records.

    Each document gets its lowest portal invoice number. These can be long and are shared by many
    documents, so only their hash and rank are shuffled and the full string is joined back last.
    """
    digest_expr = "unhex(sha2(portal_invoice_number, 256)) AS digest"
    portal_numbers = (
        records.select("portal_invoice_number").distinct().selectExpr("*", digest_expr)
    )
    ranked = with_row_number(portal_numbers, ["portal_invoice_number"])
    incoming = records.selectExpr(
        "source_number AS document_number", "invoice_sent", digest_expr
    )
    with_status = checkpoint(ledger.look_up(incoming, "sent_date IS NULL", "unsent"))

    unsent = with_status.filter("unsent").drop("unsent")
    with_rank = lookup_join(
        unsent, ranked.select("digest", "position"), ["digest"], hot_keys_in=with_status
    )
    deduped = first_per_key(with_rank, ledger.keys, ["position"]).drop("position")
    newly_sent = lookup_join(deduped, ranked, ["digest"], hot_keys_in=with_status)
    ledger.upsert(newly_sent.selectExpr("*", f"{literal(sent_date)} AS sent_date"))
    return with_status.filter("unsent IS NULL").drop("digest", "unsent")


def merge_tracking_ledger(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the run's tracking records into the ledger, marking each document sent at most once.

    The records are merged as of the run date and replayed as of the next day, as happens when
    the tracking file is redelivered. Unmatched records are reported.
    """
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS).narrowed_to_numbers()
    folder = resolve_output_folder(spark, output)
    ledger = get_tracking_ledger(spark, folder)
    with background(spark) as submit:
        submit(add_documents, ledger, month.typed)
        records = checkpoint_to_parquet(month.tracking)
    with background(spark) as submit:
        submit(
            _publish_report,
            mark_sent(ledger, records, settings.run_date),
            f"{folder}/unmatched_records",
        )
        mark_sent(ledger, records, settings.run_date + timedelta(days=1))
    return ledger.read()


def _publish_report(rows: DataFrame, output: str) -> None:
    with publish_version(rows.sparkSession, output) as version:
        version.save("rows", rows)
