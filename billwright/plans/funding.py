"""Stage 3: check invoices against available purchase order balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwright.functions.money import within_budget
from billwright.functions.text import composite_key
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.plans.purchase_orders import LINE_KEY, match_lines, with_site_key
from billwright.settings import Settings


def with_balances(
    pooled_totals: DataFrame, line_summary: DataFrame, settings: Settings
) -> DataFrame:
    """Add the ``available`` balance and a ``within_budget`` flag to each pooled total.

    Every matching PO line must cover the total, so the minimum balance applies; balances are never
    summed. Falls back to the billing site's lines if the site has no line or an unknown balance.
    """
    balance_struct = (
        "struct(lowest_available AS lowest, unknown_count = 0 AS all_known)"
    )
    available_expr = """CASE
        WHEN own.all_known THEN own.lowest
        WHEN partner.all_known THEN least(own.lowest, partner.lowest)
    END"""
    return match_lines(
        pooled_totals, line_summary, balance_struct, settings
    ).selectExpr(
        "* EXCEPT (own, partner)",
        f"{available_expr} AS available",
        f"{within_budget('pooled_total', available_expr)} AS within_budget",
    )


def with_group_funding_status(balances: DataFrame, settings: Settings) -> DataFrame:
    """Add ``site_key`` and ``accepted``: sites that share a key on a PO pass or fail together."""
    keyed_balances = with_site_key(balances, "site", settings)
    return lookup_join(
        keyed_balances,
        aggregate(keyed_balances, LINE_KEY, accepted="bool_and(within_budget)"),
        LINE_KEY,
    )


def check_invoice_funding(
    prepared: DataFrame, funding_status: DataFrame, group_sizes: DataFrame | None
) -> DataFrame:
    """Join group totals, balance and funding status to invoices, rejecting those without a PO."""
    metric_cols = ["invoice_count", "site_total", "pooled_total", "available"]
    group_lookup = funding_status.selectExpr(*GROUP_COLUMNS, *metric_cols, "accepted")
    return lookup_join(
        prepared, group_lookup, GROUP_COLUMNS, hot_keys_in=group_sizes
    ).selectExpr(
        *prepared.columns,
        *metric_cols,
        "accepted IS TRUE AS accepted",
        f"if(accepted, {composite_key(*GROUP_COLUMNS)}, NULL) AS group_key",
    )
