"""Monthly billing trend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from billwright.functions.dates import calendar_months_between
from billwright.functions.money import TOTAL_TYPE, ratio, sum_or_null, sum_or_zero
from billwright.functions.quoting import literal
from billwright.operators.aggregates import aggregate
from billwright.operators.combining import combine_groups
from billwright.operators.ordering import top_n_rows
from billwright.plans.invoices import with_contract_month
from billwright.plans.month import BillingMonth
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource


def combine_rows(spark: SparkSession, source: InputSource) -> DataFrame:
    """Aggregate invoices by site, PO and contract month, collapsing equal amounts to one value.

    ``full_total`` is the actual sum. Where ``total`` differs, a run with ``collapse_equal`` underbills.
    """
    keys = [*GROUP_COLUMNS, "contract_month"]
    amount_columns = ["subtotal", "tax_amount", "total"]
    text_columns = ["description", "billing_group", "parent_account"]
    month = BillingMonth(spark, source)
    combined = combine_groups(
        with_contract_month(month.typed, *GROUP_COLUMNS),
        keys,
        amount_columns,
        text_columns,
        collapse_equal=True,
        hot_keys_in=month.invoices,
        row_count="count(*)",
        full_total=sum_or_null("total"),
    )
    return combined.selectExpr(
        *keys, "row_count", *amount_columns, "full_total", *text_columns
    )


def monthly_site_variance(spark: SparkSession, source: InputSource) -> DataFrame:
    """Compare each site's monthly total with its total for the previous calendar month."""
    invoices = with_contract_month(BillingMonth(spark, source).typed, "site")
    monthly_totals = aggregate(
        invoices, ["site", "contract_month"], month_total=sum_or_zero("total")
    )
    # Each window partition has one row per month, regardless of the site's invoice count.
    window_spec = "OVER (PARTITION BY site ORDER BY contract_month)"
    is_consecutive = (
        f"lag(contract_month) {window_spec} = add_months(contract_month, -1)"
    )
    change_expr = "month_total - previous_total"
    return monthly_totals.selectExpr(
        "*",
        f"if({is_consecutive}, lag(month_total) {window_spec}, NULL) AS previous_total",
    ).selectExpr(
        "*",
        f"CAST({change_expr} AS {TOTAL_TYPE}) AS change",
        f"{ratio(change_expr, 'abs(previous_total)')} AS change_ratio",
    )


def billing_gaps(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ranges of past months with no charges for a previously billed site and PO."""
    current_month = literal(settings.run_date.replace(day=1))
    invoices = with_contract_month(
        BillingMonth(spark, source, settings).typed, *GROUP_COLUMNS
    )
    charges = invoices.filter(f"total > 0 AND contract_month < {current_month}")
    billed_months = charges.select(*GROUP_COLUMNS, "contract_month").distinct()
    # Each window partition has one row per month, regardless of the site and PO's invoice count.
    window_spec = "OVER (PARTITION BY site, po_number ORDER BY contract_month)"
    candidate_gaps = billed_months.selectExpr(
        *GROUP_COLUMNS,
        "add_months(contract_month, 1) AS gap_start",
        f"lead(contract_month, 1, {current_month}) {window_spec} AS resumed",
    )
    return candidate_gaps.filter("gap_start < resumed").selectExpr(
        *GROUP_COLUMNS,
        "gap_start",
        "add_months(resumed, -1) AS gap_end",
        f"{calendar_months_between('gap_start', 'resumed')} AS months",
        f"resumed = {current_month} AS still_open",
    )


def top_sites(spark: SparkSession, source: InputSource, count: int = 10) -> DataFrame:
    """Return the top ``count`` sites by billed total for each month and billing group."""
    partition_keys = ["contract_month", "billing_group"]
    invoices = with_contract_month(BillingMonth(spark, source).typed, "site", "total")
    totals = aggregate(
        invoices, [*partition_keys, "site"], site_total=sum_or_null("total")
    )
    top_rows = top_n_rows(
        totals, [desc("site_total"), "site"], count, per=partition_keys
    )
    return top_rows.selectExpr(*partition_keys, "position", "site", "site_total")
