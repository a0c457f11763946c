"""Funds check diagnostics: purchase order shortfalls and possible resolutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from billwright.functions.dates import truncate_to_day
from billwright.functions.money import (
    TOTAL_TYPE,
    ratio,
    sum_or_null,
    sum_or_zero,
    within_budget,
)
from billwright.functions.quoting import literal
from billwright.functions.text import normalize_code
from billwright.operators.aggregates import aggregate
from billwright.operators.filters import first_failure_expr
from billwright.operators.fuzzy import fuzzy_match_codes
from billwright.operators.joins import lookup_join, anti_join
from billwright.operators.ordering import with_row_number, running_sum
from billwright.operators.sets import count_keys_by_side
from billwright.plans import purchase_orders
from billwright.plans.funding import with_balances
from billwright.plans.month import FUNDING_CHECK_INPUTS, BillingMonth
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint


def funding_shortfall(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank purchase orders by the additional funding to request from the customer."""
    balances_df = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).balances
    shortfalls_df = aggregate(
        balances_df.filter("NOT within_budget"),
        ["po_number"],
        short_sites="count(available)",
        shortfall=sum_or_zero("pooled_total - available"),
        unmatched_sites="count_if(available IS NULL)",
        unmatched_total=sum_or_zero("site_total", where="available IS NULL"),
    )
    return with_row_number(
        shortfalls_df, [desc("shortfall"), desc("unmatched_total"), "po_number"]
    )


def po_utilization(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each PO's balance with the month's billing, flagging POs lacking lines or invoices."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    po_totals_df = count_keys_by_side(
        month.lines.select("po_number", "available"),
        month.prepared.select("po_number", "total"),
        "po_number",
        available_total=sum_or_null("available"),
        billed_total=sum_or_zero("total"),
    )
    status_expr = first_failure_expr(
        {"no_lines": "left_rows > 0", "idle": "right_rows > 0"}
    )
    return po_totals_df.selectExpr(
        "po_number",
        "left_rows AS line_count",
        "available_total",
        "right_rows AS invoice_count",
        "billed_total",
        f"coalesce({status_expr}, 'billed') AS status",
        f"{ratio('billed_total', 'available_total')} AS utilization",
    )


def running_drawdown(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the running total and remaining balance after each invoice, per site and PO.

    Invoices are payable until the balance is first overdrawn. A later credit does not make the
    group's subsequent invoices payable.
    """
    order_cols = ["invoice_date", "internal_id"]
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).narrowed_to(
        *order_cols
    )
    invoices_df = month.stored("prepared").filter("po_number IS NOT NULL")
    amounts_df = aggregate(
        invoices_df, [*GROUP_COLUMNS, *order_cols], drawn=sum_or_zero("total")
    )
    balances_df = month.balances.selectExpr(*GROUP_COLUMNS, "available")
    drawdown_df = lookup_join(
        running_sum(amounts_df, GROUP_COLUMNS, order_cols, "drawn"),
        balances_df,
        GROUP_COLUMNS,
    )
    return lookup_join(
        invoices_df, drawdown_df, [*GROUP_COLUMNS, *order_cols], hot_keys_in=invoices_df
    ).selectExpr(
        "internal_id",
        *GROUP_COLUMNS,
        "invoice_date",
        "total",
        "available",
        f"CAST(running_sum AS {TOTAL_TYPE}) AS running_total",
        f"CAST(available - running_sum AS {TOTAL_TYPE}) AS remaining",
        f"{within_budget('running_peak', 'available')} AS payable",
    )


def shared_balance_overdraw(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find shared balances overdrawn by sites that each passed the funds check individually."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    matched_df = purchase_orders.match_lines(
        month.verdicts.filter("accepted").selectExpr(
            *GROUP_COLUMNS, "billing_site", "site_total"
        ),
        month.line_summary.filter("lowest_available IS NOT NULL"),
        "struct(site_key, lowest_available)",
        settings,
    )
    drawdown_df = aggregate(
        matched_df.selectExpr(
            "po_number", "site_total", "inline(array(coalesce(own, partner)))"
        ),
        purchase_orders.LINE_KEY,
        site_count="count(*)",
        drawn_total=sum_or_zero("site_total"),
        available="min(lowest_available)",
    )
    return drawdown_df.filter("site_count > 1 AND drawn_total > available").selectExpr(
        "*", f"CAST(drawn_total - available AS {TOTAL_TYPE}) AS overdraw"
    )


def exception_aging(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate funding exceptions by billing group, cause and days left in the date window."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    rejected_df = month.narrowed_to("billing_group", "invoice_date").refused
    direct_cause_expr = first_failure_expr(
        {
            "no_po": "po_number IS NOT NULL",
            "no_balance": "available IS NOT NULL",
            "over_balance": within_budget("pooled_total", "available"),
        }
    )
    age_expr = (
        f"datediff({literal(settings.run_date)}, {truncate_to_day('invoice_date')})"
    )
    aging_df = rejected_df.selectExpr(
        "billing_group",
        f"coalesce({direct_cause_expr}, 'shared_key') AS cause",
        f"{settings.window_days} - {age_expr} AS days_left",
        "total",
    )
    return aggregate(
        aging_df,
        ["billing_group", "cause", "days_left"],
        invoice_count="count(*)",
        refused_total=sum_or_zero("total"),
    )


def suggest_po_matches(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest corrections for billed POs without lines by fuzzy matching against downloaded POs.

    A candidate must be within an edit distance of one and have a line for the site.
    """
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    code_expr = f"{normalize_code('po_number')} AS code"
    line_summary_df = month.stored("line_summary")
    unmatched_df = anti_join(month.totals, line_summary_df, ["po_number"]).selectExpr(
        "*", code_expr
    )
    unmatched_df = checkpoint(
        purchase_orders.with_site_key(unmatched_df, "site", settings)
    )
    known_pos_df = line_summary_df.selectExpr(
        "site_key", code_expr, "po_number AS label"
    )
    matches_df = fuzzy_match_codes(unmatched_df, known_pos_df, within=["site_key"])
    return lookup_join(unmatched_df, matches_df, ["site_key", "code"]).selectExpr(
        *GROUP_COLUMNS,
        "invoice_count",
        "site_total",
        "label AS suggested_po",
        "distance",
        "coalesce(candidate_count, 0) AS candidate_count",
    )


def recheck_funds(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the totals whose funding status changes after applying a newer PO download."""
    month = BillingMonth(
        spark, source, settings, [*FUNDING_CHECK_INPUTS, "po_workbooks"]
    )
    scan = purchase_orders.scan_po_workbooks(month.inputs["po_workbooks"]).stored()
    # A loaded workbook replaces all lines of its PO, so only those POs need rechecking.
    loaded_df = purchase_orders.load_manifest(scan).filter("loaded").select("po_number")
    old_balances_df = lookup_join(
        month.balances, loaded_df, ["po_number"], "inner"
    ).withColumnsRenamed(
        {"available": "old_available", "within_budget": "was_within_budget"}
    )
    new_summary_df = purchase_orders.summarise_po_lines(
        purchase_orders.parse_lines(scan.rows, settings)
    )
    return (
        with_balances(old_balances_df, new_summary_df, settings)
        .filter("within_budget != was_within_budget")
        .selectExpr(
            *GROUP_COLUMNS,
            "pooled_total",
            "old_available",
            "available AS new_available",
            "if(within_budget, 'now_funded', 'now_short') AS change",
        )
    )
