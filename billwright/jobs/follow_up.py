"""Bill unsent invoices and compute adjustments after the month's first upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE, sum_or_zero
from billwright.jobs import outputs
from billwright.jobs.ledgers import (
    get_all_versions,
    get_latest_versions,
    build_site_updates,
)
from billwright.jobs.monthly_run import MonthlyRun
from billwright.jobs.outputs import Output, write_outputs
from billwright.layout import Layout
from billwright.operators.aggregates import aggregate
from billwright.operators.filters import first_failure_expr, apply_filters
from billwright.operators.joins import lookup_join, upsert_rows, semi_join, anti_join
from billwright.plans import deliveries, purchase_orders
from billwright.plans.month import UPLOAD_INPUTS, BillingMonth
from billwright.plans.preparation import (
    GROUP_COLUMNS,
    build_eligibility_predicates,
    deduplicate_site_lookup,
)
from billwright.plans.upload import build_upload_predicates
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import (
    checkpoint,
    resolve_output_folder,
    checkpoint_to_parquet,
)
from billwright.storage.versions import VersionedFolder, publish_version

_REASON_FIELD = ("reason", "string", "Reason")
STILL_UNSENT = Output(
    "still_unsent",
    "still_unsent",
    Layout("unsent invoices", [_REASON_FIELD, *schemas.PREPARED]),
    "xlsx",
    ("reason", "po_number", "site", "internal_id"),
)


def follow_up_billing_run(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Bill invoices missing from the first upload using late-arriving data, without duplicates.

    Sent invoices are read from the monthly run in ``output``, which is not modified. If there is
    no such run, they are derived from the source once and persisted. The latest version of each
    unsent invoice is then billed against the updated site master and only the new PO balances.

    Writes the follow-up upload, its members, its tracking file and the invoices that are still
    refused or withheld to ``output/follow-up``. Returns one row per upload line. Rerunning
    replaces the follow-up upload instead of adding another.
    """
    required_inputs = [
        *UPLOAD_INPUTS,
        "invoice_files",
        "site_workbooks",
        "po_workbooks",
    ]
    first_run = BillingMonth(
        spark, source, settings, required_inputs
    ).narrowed_to_numbers()
    folder = resolve_output_folder(spark, output)
    sent_ids_df, sent_numbers_df = _load_first_upload_keys(first_run, source, folder)

    follow_up = BillingMonth(
        spark, _build_follow_up_lookups(first_run, sent_numbers_df), settings
    )
    unsent_df = anti_join(
        get_latest_versions(get_all_versions(first_run)), sent_ids_df, ["internal_id"]
    )
    follow_up.adopt(
        "eligible",
        checkpoint_to_parquet(
            apply_filters(unsent_df, build_eligibility_predicates(settings))
        ),
    )
    follow_up.stored("billable")
    used_numbers_df = sent_numbers_df.distinct().selectExpr("*", "true AS used")
    predicates = {
        **build_upload_predicates(settings),
        "number_already_sent": "used IS NULL",
    }
    groups_df = checkpoint_to_parquet(
        lookup_join(follow_up.stored("groups"), used_numbers_df, ["invoice_number"])
    )
    follow_up.adopt("submitted", apply_filters(groups_df, predicates))
    follow_up.adopt(
        STILL_UNSENT.table,
        _get_unsent_invoices(follow_up, groups_df, first_failure_expr(predicates)),
    )

    with publish_version(spark, f"{folder}/follow-up") as version:
        output_specs = [outputs.UPLOAD, outputs.MEMBERS, outputs.TRACKING, STILL_UNSENT]
        write_outputs(follow_up, output_specs, version.path)
        lines_df = follow_up.upload.join(
            groups_df.select(*GROUP_COLUMNS, "member_count"), GROUP_COLUMNS
        ).select(
            *GROUP_COLUMNS,
            "sequence_number",
            "invoice_number",
            "invoice_date",
            "po_line_number",
            "member_count",
            "invoice_amount",
        )
        return version.save("upload_lines", lines_df)


def _load_first_upload_keys(
    first_run: BillingMonth, source: InputSource, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the first upload's internal IDs and invoice numbers, persisting them if needed."""
    monthly_run = MonthlyRun(first_run.spark, source, folder, first_run.settings)
    snapshots = VersionedFolder(first_run.spark, f"{folder}/first-upload")
    if monthly_run.was_started():
        path = monthly_run.published(5).path
    else:
        if snapshots.current() is None:
            with snapshots.publish() as version:
                version.save(outputs.MEMBERS.name, first_run.members)
                version.save(outputs.UPLOAD.name, first_run.uploaded_numbers)
        path = snapshots.current().path
    read_parquet = first_run.spark.read.parquet
    return (
        read_parquet(f"{path}/{outputs.MEMBERS.name}.parquet").select("internal_id"),
        read_parquet(f"{path}/{outputs.UPLOAD.name}.parquet").select("invoice_number"),
    )


def _build_follow_up_lookups(
    first_run: BillingMonth, sent_numbers_df: DataFrame
) -> dict[str, DataFrame]:
    """Refresh the lookup tables from late-arriving data, excluding used invoice numbers."""
    inputs = first_run.inputs
    settings = first_run.settings
    master_df = schemas.SITE_MASTER.without("row_id").select(
        deduplicate_site_lookup(inputs["site_master"])
    )
    site_scan = deliveries.scan_site_reports(inputs["site_workbooks"], settings)
    updates_df = checkpoint(
        build_site_updates(master_df, deliveries.get_reported_sites(site_scan))
    )
    po_scan = purchase_orders.scan_po_workbooks(inputs["po_workbooks"])
    used_numbers_df = sent_numbers_df.toDF("consolidated_number")
    lookups = {
        "site_master": upsert_rows(master_df, updates_df, ["site"]).selectExpr(
            "*", "0L AS row_id"
        ),
        "lines": schemas.PO_LINES.select(
            purchase_orders.parse_lines(po_scan.rows, settings)
        ),
        "consolidation_map": anti_join(
            inputs["consolidation_map"].dropna(),
            used_numbers_df,
            used_numbers_df.columns,
        ),
    }
    checkpointed = {name: checkpoint_to_parquet(df) for name, df in lookups.items()}
    return checkpointed | {"site_aliases": inputs["site_aliases"]}


def _get_unsent_invoices(
    follow_up: BillingMonth, groups_df: DataFrame, reason_expr: str
) -> DataFrame:
    reasons_df = groups_df.selectExpr(
        *GROUP_COLUMNS, f"{reason_expr} AS reason"
    ).filter("reason IS NOT NULL")
    withheld_df = lookup_join(
        follow_up.billable, reasons_df, GROUP_COLUMNS, "inner", follow_up.group_sizes
    )
    refused_df = follow_up.refused.selectExpr("*", "'funding' AS reason")
    return checkpoint(
        DataFrame.union(*map(STILL_UNSENT.layout.select, (refused_df, withheld_df)))
    )


def billing_adjustments(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute credits and rebills for uploaded invoices whose amount, site or PO changed.

    Billed totals per ID, site and PO are compared with the latest version of each invoice. A
    negative ``adjustment`` is owed to the customer. The ``members`` of the sent upload are derived
    from the other inputs unless provided.
    """
    month = BillingMonth(spark, source, settings, [*UPLOAD_INPUTS, "invoice_files"])
    key_columns = ["internal_id", *GROUP_COLUMNS]
    billed_df = month.stored("members").selectExpr(
        *key_columns, "total", "true AS billed"
    )
    versions_df = get_all_versions(month).select(
        *key_columns, "total", "exported_at", "document_number"
    )
    due_df = semi_join(get_latest_versions(versions_df), billed_df, ["internal_id"])
    totals_df = aggregate(
        billed_df.union(due_df.selectExpr(*key_columns, "total", "false AS billed")),
        key_columns,
        billed_count="count_if(billed)",
        billed_total=sum_or_zero("total", where="billed"),
        due_total=f"CAST({sum_or_zero('total', where='NOT billed')} AS {AMOUNT_TYPE})",
    )
    adjustment_expr = f"CAST(due_total - billed_total AS {TOTAL_TYPE}) AS adjustment"
    return totals_df.selectExpr("*", adjustment_expr).filter("adjustment != 0")
