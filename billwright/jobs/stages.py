"""Standalone jobs for each step of the monthly billing run.

A job reads any intermediate outputs listed in its source using their declared schemas (see
:data:`billwright.sources.inputs.INTERMEDIATE_LAYOUTS`), and computes the rest from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.jobs import outputs
from billwright.jobs.outputs import Output, write_outputs
from billwright.plans.consolidation import PLANNED_COLUMNS
from billwright.plans.invoices import ParsedInvoices
from billwright.plans.month import (
    FUNDING_CHECK_INPUTS,
    PREPARATION_INPUTS,
    RECONCILIATION_INPUTS,
    UPLOAD_INPUTS,
    BillingMonth,
)
from billwright.session import background
from billwright.settings import DEFAULTS, Settings
from billwright.sources.folders import spread
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint
from billwright.storage.versions import publish_version


def normalize_invoices(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the full export, and quarantine rows with a malformed date or amount in raw form."""
    validated_df = ParsedInvoices(
        spread(BillingMonth(spark, source, settings).invoices)
    ).screened
    # Write valid and quarantined rows in a single pass, to separate partitions.
    labeled_df = validated_df.selectExpr(
        "* EXCEPT (well_formed)", "if(well_formed, 'typed', 'quarantined') AS state"
    )
    with publish_version(spark, output) as version:
        saved_df = version.save("invoices", labeled_df, partition_by="state")
    return saved_df.filter("state = 'typed'").drop("state", "raw")


def invoice_rejects(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """List every malformed date or amount, so that it can be corrected in the accounting system."""
    rejects_df = ParsedInvoices(
        spread(BillingMonth(spark, source).invoices)
    ).malformed_cells
    with publish_version(spark, output) as version:
        return version.save("invoice_rejects", rejects_df)


def prepare_invoices(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 1: filter to last month's invoices for in-scope accounts and sites, and add site data.

    Also writes the quarantined rows, the pooled totals, the PO request list and the row report.
    """
    month = BillingMonth(spark, source, settings, PREPARATION_INPUTS)
    _publish(month, output, *outputs.PREPARATION_OUTPUTS)
    return month.prepared


def pooled_site_totals(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sum the month's invoices by site and purchase order, pooling co-located sites."""
    month = BillingMonth(spark, source, settings, PREPARATION_INPUTS)
    _publish(month, output, outputs.POOLED_TOTALS)
    return month.pooled.drop("invoice_count")


def po_request_list(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Populate the portal's request template with the purchase orders billed for the month."""
    month = BillingMonth(spark, source, settings, PREPARATION_INPUTS)
    _publish(month, output, outputs.PO_REQUESTS)
    return month.requests


def parse_po_lines(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 2: parse each PO line's number, site and remaining balance from its worksheet row."""
    po_lines_df = BillingMonth(spark, source, settings).lines
    with publish_version(spark, output) as version:
        return version.save(outputs.PO_LINES.name, po_lines_df)


def po_balances(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each pooled total to the remaining PO balance of its site or partner site."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    _publish(month, output, outputs.BALANCES)
    return month.balances.drop("invoice_count")


def check_funds(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 3: split the month's invoices into those funded by their PO and funding exceptions."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    month.stored("prepared")
    _publish(
        month,
        output,
        outputs.BALANCES,
        outputs.CHECKED,
        outputs.REFUSED,
        outputs.ACCEPTED,
    )
    return month.checked.selectExpr(
        "internal_id",
        "document_number",
        "site",
        "po_number",
        "billing_site",
        "total",
        "site_total",
        "pooled_total",
        "available",
        "accepted",
        "group_key",
    )


def row_funnel(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the rows kept and dropped at each step from the raw export to the funded invoices."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).narrowed_to()
    with background(spark) as submit:
        preparation_future = submit(checkpoint, month.preparation_report)
        funding_report_df = month.funding_report
    funnel_df = preparation_future.result().unionByName(funding_report_df)
    with publish_version(spark, output) as version:
        return version.save("row_funnel", funnel_df)


def plan_consolidation(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 4: list the accepted invoices that share a site and PO and need one invoice number."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).narrowed_to(
        *PLANNED_COLUMNS
    )
    _publish(month, output, outputs.PLAN, outputs.PLAN_TOTALS)
    return month.plan


def consolidation_totals(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sum each group of accepted invoices that needs a consolidated invoice number."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).narrowed_to(
        *PLANNED_COLUMNS
    )
    _publish(month, output, outputs.PLAN_TOTALS)
    return month.plan_totals


def exception_report(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Combine the funding, date and keyword exceptions into one workbook for review."""
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS)
    _publish(month, output, outputs.EXCEPTIONS)
    return month.exceptions


def build_upload(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 5: populate the portal's upload template, one numbered line per funded site and PO.

    Also writes the exception report, and the upload's member invoices for tracking.
    """
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS)
    requested_outputs = [
        *outputs.ROLL_UP_OUTPUTS,
        outputs.UPLOAD,
        outputs.EXCEPTIONS,
        outputs.MEMBERS,
    ]
    _publish(month, output, *requested_outputs)
    return schemas.UPLOAD.select(month.upload)


def tracking_records(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 6: map each uploaded invoice back to its source invoices, to mark those as sent.

    If the submitted ``upload`` and the ``members`` written with it are provided, no other input is
    read. An upload row with no matching member is an error.
    """
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS).narrowed_to_numbers()
    _publish(month, output, outputs.TRACKING)
    return month.tracking


def reconcile_upload(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage 6: check whether the portal's invoice numbers exactly match those uploaded.

    A mismatch is written as a ``False`` result and does not fail the job.
    """
    month = BillingMonth(
        spark, source, settings, RECONCILIATION_INPUTS
    ).narrowed_to_numbers()
    _publish(month, output, outputs.RECONCILIATION_RESULT)
    return month.reconciliation


def _publish(
    month: BillingMonth, output: str | None, *requested_outputs: Output
) -> None:
    with publish_version(month.spark, output) as version:
        write_outputs(month, requested_outputs, version.path)
