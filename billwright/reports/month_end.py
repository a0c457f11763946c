"""Month-end reports that explain how a billing run handled each invoice and amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from billwright import schemas
from billwright.errors import UnbalancedTotalsError
from billwright.functions.money import TOTAL_TYPE, sum_or_zero
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.filters import first_failure_expr, apply_filters, split
from billwright.operators.joins import lookup_join, anti_join
from billwright.operators.ordering import top_n_rows
from billwright.plans.consolidation import NEEDS_CONSOLIDATION, PLANNED_COLUMNS
from billwright.plans.invoices import ParsedInvoices
from billwright.plans.month import (
    FUNDING_CHECK_INPUTS,
    PREPARATION_INPUTS,
    UPLOAD_INPUTS,
    BillingMonth,
)
from billwright.plans.preparation import (
    GROUP_COLUMNS,
    build_eligibility_predicates,
    prefilter_billing_month,
)
from billwright.plans.upload import build_upload_predicates
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint


def preview_invoices(
    spark: SparkSession,
    source: InputSource,
    settings: Settings = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Return the first ``count`` invoices that pass both date filters, to sanity-check a run date."""
    predicates = build_eligibility_predicates(settings)
    del predicates["parent_account"]
    candidates = prefilter_billing_month(
        BillingMonth(spark, source, settings).invoices, settings
    )
    preview_columns = ["internal_id", "invoice_date", "site", "total"]
    filtered = apply_filters(ParsedInvoices(candidates).typed, predicates).selectExpr(
        *preview_columns
    )
    top_rows = top_n_rows(
        filtered, [asc_nulls_last(name) for name in preview_columns], count
    )
    return top_rows.selectExpr("position", *preview_columns)


def colocated_pairs(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each site's total with those of the sites billed through it, to explain pooled totals."""
    totals = BillingMonth(spark, source, settings, PREPARATION_INPUTS).stored("totals")
    partners = totals.selectExpr(
        "billing_site AS site",
        "po_number",
        "site AS partner_site",
        "site_total AS partner_total",
    )
    # Join many-to-one from partner to billing site, so a site with many partners does not skew a task.
    pairs = lookup_join(partners, totals, GROUP_COLUMNS, "inner")
    unpaired = anti_join(totals, partners, GROUP_COLUMNS)
    partner_amount_expr = "if(billing_site != site, coalesce(partner_total, 0), 0)"
    return pairs.unionByName(unpaired, allowMissingColumns=True).selectExpr(
        *GROUP_COLUMNS,
        "partner_site",
        "billing_site",
        "site_total",
        "partner_total",
        f"CAST(site_total + {partner_amount_expr} AS {TOTAL_TYPE}) AS pair_total",
    )


def single_invoice_groups(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accepted invoices in single-invoice (site, PO) groups, which need no consolidation."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).narrowed_to(
        *PLANNED_COLUMNS
    )
    _, single_invoices = split(month.accepted, NEEDS_CONSOLIDATION)
    return single_invoices.selectExpr(*GROUP_COLUMNS, *PLANNED_COLUMNS, "total")


def roll_up_invoices(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate funded invoices to one row per site and PO, with its consolidated number."""
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS)
    return schemas.GROUPS.select(
        month.rolled_up("document_number", "description", "billing_group")
    )


def invoice_disposition(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each exported row was included in the upload and, if not, why."""
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS).narrowed_to_numbers()
    id_columns = ["internal_id", "exported_at"]

    # Most rows belong to other months. Classify them during the scan to avoid shuffling them.
    pre_join_predicates = {
        "malformed": "well_formed",
        **build_eligibility_predicates(settings),
    }
    ineligible = (
        ParsedInvoices(month.invoices, amounts=False)
        .screened.selectExpr(
            *id_columns, f"{first_failure_expr(pre_join_predicates)} AS outcome"
        )
        .filter("outcome IS NOT NULL")
    )

    eligible = month.stored("eligible").selectExpr(*id_columns, *GROUP_COLUMNS)
    # Materialize the funding results and rejected IDs, since both the roll-up and outcomes use them.
    month.stored("prepared")
    month.stored("verdicts")
    month.adopt("refused", checkpoint(month.refused.select("internal_id")))
    groups = month.groups.selectExpr(
        *GROUP_COLUMNS,
        "invoice_number",
        f"{first_failure_expr(build_upload_predicates(settings))} AS withheld",
    )
    group_statuses = lookup_join(
        month.verdicts.selectExpr(*GROUP_COLUMNS, "accepted"), groups, GROUP_COLUMNS
    )
    enriched = eligible
    for lookup, join_keys in (
        (month.sites.selectExpr("site", "true AS listed"), ["site"]),
        (group_statuses, GROUP_COLUMNS),
        (_count_rejections(month), ["internal_id"]),
    ):
        enriched = lookup_join(enriched, lookup, join_keys, hot_keys_in=eligible)
    post_join_predicates = {
        "unknown_site": "listed",
        "no_po": "po_number IS NOT NULL",
        "unfunded": "accepted",
        "id_refused": "refusals IS NULL",
    }
    outcome_expr = (
        f"coalesce({first_failure_expr(post_join_predicates)}, withheld, 'uploaded')"
    )
    return enriched.selectExpr(
        *id_columns,
        f"{outcome_expr} AS outcome",
        f"if({outcome_expr} = 'uploaded', invoice_number, NULL) AS portal_invoice_number",
    ).unionByName(ineligible, allowMissingColumns=True)


def control_totals(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each PO's prepared total with its duplicate, rejected, withheld and uploaded totals.

    Raises:
        UnbalancedTotalsError: If the totals of any purchase order do not balance.
    """
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS)
    deduplicated = count_rows(
        month.stored("prepared"), schemas.PREPARED.names, "copies"
    )
    invoice_amounts = lookup_join(
        deduplicated, _count_rejections(month), ["internal_id"]
    ).selectExpr(
        "po_number",
        "total * copies AS prepared_total",
        "total * (copies - 1) AS repeated_total",
        "if(refusals > 0, total, NULL) AS refused_total",
    )
    withheld = month.stored("groups").filter(
        f"{first_failure_expr(build_upload_predicates(settings))} IS NOT NULL"
    )
    amounts = invoice_amounts
    for group_amounts in (
        withheld.selectExpr("po_number", "total AS withheld_total"),
        month.upload.selectExpr("po_number", "invoice_amount AS uploaded_total"),
    ):
        amounts = amounts.unionByName(group_amounts, allowMissingColumns=True)
    sum_exprs = {name: sum_or_zero(name) for name in amounts.columns[1:]}
    totals = checkpoint(aggregate(amounts, ["po_number"], **sum_exprs))
    unbalanced = totals.filter(
        "prepared_total != repeated_total + refused_total + withheld_total + uploaded_total"
    ).first()
    if unbalanced:
        details = ", ".join(f"{name} {unbalanced[name]}" for name in sum_exprs)
        raise UnbalancedTotalsError(
            f"PO {unbalanced.po_number} does not balance: {details}"
        )
    return totals


def _count_rejections(month: BillingMonth) -> DataFrame:
    return count_rows(month.refused, ["internal_id"], "refusals")


def billing_summary(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum accepted and rejected amounts by district, site type and billing group, with subtotals."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).narrowed_to(
        "billing_group"
    )
    site_totals = aggregate(
        month.checked,
        ["site", "billing_group"],
        invoice_count="count(*)",
        accepted_total=sum_or_zero("total", where="accepted"),
        refused_total=sum_or_zero("total", where="NOT accepted"),
    )
    enriched = checkpoint(lookup_join(site_totals, month.sites, ["site"]))
    dimensions = ["district", "site_type", "billing_group"]
    measures = [
        "coalesce(sum(invoice_count), 0) AS invoice_count",
        "count(DISTINCT site) AS site_count",
        *(
            f"{sum_or_zero(name)} AS {name}"
            for name in ("accepted_total", "refused_total")
        ),
    ]
    subtotals = enriched.groupingSets(
        [dimensions[:depth] for depth in (3, 2, 1)], *dimensions
    ).agg(expr("3 - bit_count(grouping_id()) AS depth"), *map(expr, measures))
    # Compute the grand total separately, since a grouping set returns no row for an empty month.
    grand_total = enriched.selectExpr("0 AS depth", *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "depth", "* EXCEPT (depth)"
    )
