"""Review exports that contain full records, including every source column."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.extras import columns_to_extras
from billwright.jobs import outputs
from billwright.jobs.outputs import write_outputs
from billwright.operators.filters import apply_filters
from billwright.plans import deliveries
from billwright.plans.month import BillingMonth
from billwright.plans.preparation import GROUP_COLUMNS, build_eligibility_predicates
from billwright.settings import DEFAULTS, Settings
from billwright.sources.csv import scan_csv_files
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint
from billwright.storage.versions import publish_version


def carry_extra_columns(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Prepare invoices and check funds, passing through extra export and site master columns.

    The prepared, accepted and exception files get an ``export: <header>`` or ``site: <header>``
    column for each extra, plus a source file column. Reads back the accepted and exception files
    and returns one row per invoice and extra, or one row with nulls for an invoice with no extras.
    """
    settings = replace(settings, carry_extras=True)
    required_inputs = ["invoice_files", "site_master", "site_aliases", "po_lines"]
    month = BillingMonth(spark, source, settings, required_inputs)
    invoice_scan = scan_csv_files(
        month.inputs["invoice_files"], schemas.INVOICE, extras_from="export"
    )
    invoices = deliveries.get_valid_invoices(
        deliveries.validate_records(invoice_scan)
    ).selectExpr(
        "* EXCEPT (extras)",
        f"concat({columns_to_extras('file', ['src_file'])}, extras) AS extras",
    )
    month.adopt(
        "eligible",
        checkpoint(apply_filters(invoices, build_eligibility_predicates(settings))),
    )
    review_outputs = [
        outputs.PREPARED,
        outputs.CHECKED,
        outputs.ACCEPTED,
        outputs.REFUSED,
    ]
    with publish_version(spark, output) as version:
        write_outputs(month, review_outputs, version.path)

    base_columns = ["internal_id", *GROUP_COLUMNS, "total", "accepted"]
    extras = month.extra_columns
    accepted, rejected = (
        export.read_back(
            spark,
            extras.added_to(export.exported_layout(settings.headers)),
            version.path,
        ).selectExpr(*base_columns, f"{extras.gathered()} AS extras")
        for export in (outputs.ACCEPTED, outputs.REFUSED)
    )
    return accepted.unionByName(rejected).selectExpr(
        "concat_ws('', filter(extras, cell -> cell.origin = 'file').value) AS src_file",
        *base_columns,
        "inline_outer(filter(extras, cell -> cell.origin != 'file'))",
    )
