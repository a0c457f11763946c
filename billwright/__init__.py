"""Billwright: monthly billing against purchase orders, on Spark.

Every exported job takes a SparkSession and an input source and returns a DataFrame.
"""

import sys

from pyspark import cloudpickle

from billwright.jobs.backfill import backfill_billing_months
from billwright.jobs.exception_workbooks import export_exception_workbooks
from billwright.jobs.follow_up import billing_adjustments, follow_up_billing_run
from billwright.jobs.handover import publish_handover_files, verify_run_files
from billwright.jobs.ingest import (
    ingest_invoice_files,
    ingest_po_workbooks,
    ingest_site_workbooks,
    invoice_file_manifest,
    po_load_manifest,
)
from billwright.jobs.ledgers import (
    merge_tracking_ledger,
    refresh_po_lines,
    upsert_invoice_ledger,
    upsert_site_master,
)
from billwright.jobs.monthly_run import (
    MonthlyRun,
    monthly_billing_run,
    resume_billing_run,
)
from billwright.jobs.review_files import carry_extra_columns
from billwright.jobs.stages import (
    build_upload,
    check_funds,
    consolidation_totals,
    exception_report,
    invoice_rejects,
    normalize_invoices,
    parse_po_lines,
    plan_consolidation,
    po_balances,
    po_request_list,
    pooled_site_totals,
    prepare_invoices,
    reconcile_upload,
    row_funnel,
    tracking_records,
)
from billwright.models.billing_group import predict_billing_group
from billwright.models.forecast import forecast_group_billing
from billwright.models.funding_risk import predict_funding_risk
from billwright.models.services import cluster_service_descriptions
from billwright.plans.month import BillingMonth
from billwright.reports.campuses import (
    cluster_funds_check,
    colocation_clusters,
    resolve_billing_chains,
)
from billwright.reports.export_audit import (
    change_sequence,
    duplicate_billing,
    group_counts,
    invoice_corrections,
    keyword_scan,
    match_credits,
    repeated_invoice_ids,
    stranded_invoices,
    tax_audit,
    unusual_invoice_amounts,
)
from billwright.reports.funding import (
    exception_aging,
    funding_shortfall,
    po_utilization,
    recheck_funds,
    running_drawdown,
    shared_balance_overdraw,
    suggest_po_matches,
)
from billwright.reports.month_end import (
    billing_summary,
    colocated_pairs,
    control_totals,
    invoice_disposition,
    preview_invoices,
    roll_up_invoices,
    single_invoice_groups,
)
from billwright.reports.portal import (
    consolidated_number_audit,
    portal_differences,
    portal_near_misses,
)
from billwright.reports.profiles import (
    approx_amount_quantiles,
    approx_monthly_distincts,
    approx_portal_screen,
    heavy_billing_keys,
)
from billwright.reports.sites import (
    attach_site_columns,
    lookup_conflicts,
    suggest_site_matches,
    unknown_sites,
)
from billwright.reports.trends import (
    billing_gaps,
    combine_rows,
    monthly_site_variance,
    top_sites,
)
from billwright.session import build_session
from billwright.settings import Settings
from billwright.storage.versions import latest
from billwright.streaming.funds import stream_funds_status, stream_po_workbooks
from billwright.streaming.invoices import (
    stream_dedup_invoices,
    stream_prepare_invoices,
    stream_trailing_billing,
)
from billwright.streaming.receipts import stream_portal_receipts

__all__ = [
    "BillingMonth",
    "MonthlyRun",
    "Settings",
    "approx_amount_quantiles",
    "approx_monthly_distincts",
    "approx_portal_screen",
    "attach_site_columns",
    "backfill_billing_months",
    "billing_adjustments",
    "billing_gaps",
    "billing_summary",
    "build_session",
    "build_upload",
    "carry_extra_columns",
    "change_sequence",
    "check_funds",
    "cluster_funds_check",
    "cluster_service_descriptions",
    "colocated_pairs",
    "colocation_clusters",
    "combine_rows",
    "consolidated_number_audit",
    "consolidation_totals",
    "control_totals",
    "duplicate_billing",
    "exception_aging",
    "exception_report",
    "export_exception_workbooks",
    "follow_up_billing_run",
    "forecast_group_billing",
    "funding_shortfall",
    "group_counts",
    "heavy_billing_keys",
    "ingest_invoice_files",
    "ingest_po_workbooks",
    "ingest_site_workbooks",
    "invoice_corrections",
    "invoice_disposition",
    "invoice_file_manifest",
    "invoice_rejects",
    "keyword_scan",
    "latest",
    "lookup_conflicts",
    "match_credits",
    "merge_tracking_ledger",
    "monthly_billing_run",
    "monthly_site_variance",
    "normalize_invoices",
    "parse_po_lines",
    "plan_consolidation",
    "po_balances",
    "po_load_manifest",
    "po_request_list",
    "po_utilization",
    "pooled_site_totals",
    "portal_differences",
    "portal_near_misses",
    "predict_billing_group",
    "predict_funding_risk",
    "prepare_invoices",
    "preview_invoices",
    "publish_handover_files",
    "recheck_funds",
    "reconcile_upload",
    "refresh_po_lines",
    "repeated_invoice_ids",
    "resolve_billing_chains",
    "resume_billing_run",
    "roll_up_invoices",
    "row_funnel",
    "running_drawdown",
    "shared_balance_overdraw",
    "single_invoice_groups",
    "stranded_invoices",
    "stream_dedup_invoices",
    "stream_funds_status",
    "stream_po_workbooks",
    "stream_portal_receipts",
    "stream_prepare_invoices",
    "stream_trailing_billing",
    "suggest_po_matches",
    "suggest_site_matches",
    "tax_audit",
    "top_sites",
    "tracking_records",
    "unknown_sites",
    "unusual_invoice_amounts",
    "upsert_invoice_ledger",
    "upsert_site_master",
    "verify_run_files",
]

# Pickle helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
