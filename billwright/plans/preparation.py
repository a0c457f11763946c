"""Stage 1: select the month's invoices, join site data and pool totals for co-located sites."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwright import schemas
from billwright.extras import get_extras_expr
from billwright.functions.dates import (
    truncate_to_day,
    in_trailing_days,
    may_match_date,
    spans_prior_month,
)
from billwright.functions.money import TOTAL_TYPE, sum_or_zero
from billwright.functions.quoting import literal
from billwright.functions.text import contains_any
from billwright.operators.aggregates import aggregate, count_rows, first_per_key
from billwright.operators.columns import project_to_layout
from billwright.operators.filters import (
    first_failure_expr,
    build_filter_funnel,
    apply_filters,
)
from billwright.operators.joins import lookup_join
from billwright.plans.invoices import ParsedInvoices
from billwright.settings import Settings

# Grouping key for billing, funds checks and uploads.
GROUP_COLUMNS = ["site", "po_number"]


def build_eligibility_predicates(
    settings: Settings, run_date: str | None = None
) -> dict[str, str]:
    """Return the named predicates that a typed invoice must satisfy to be billed.

    ``run_date`` is an optional SQL expression that overrides ``settings.run_date``.
    """
    run_date_expr = run_date or literal(settings.run_date)
    return {
        "date_window": in_trailing_days(
            "invoice_date", run_date_expr, settings.window_days
        ),
        "contract_month": spans_prior_month(
            "contract_start", "contract_end", run_date_expr
        ),
        "parent_account": contains_any("parent_account", settings.parent_codes),
    }


def billing_run_date_expr(settings: Settings) -> str:
    """Return a SQL expression for the date of the only monthly run that could bill an invoice.

    The date falls in the month after the contract starts, on the configured run date's day of
    month, clamped to the end of that month.
    """
    month_end = f"last_day({truncate_to_day('contract_start')})"
    unclamped_date = f"date_add({month_end}, {settings.run_date.day})"
    return f"least({unclamped_date}, last_day(date_add({month_end}, 1)))"


def prefilter_billing_month(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to rows that may be in the billing month, using only raw strings at scan time."""
    return raw_df.filter(may_match_date("contract_end", settings.month_end))


def get_eligible_invoices(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the typed invoices that satisfy :func:`build_eligibility_predicates`.

    Rows are prefiltered so that only candidates are parsed.
    """
    predicates = build_eligibility_predicates(settings)
    candidates_df = prefilter_billing_month(raw_df, settings).filter(
        predicates["parent_account"]
    )
    return apply_filters(ParsedInvoices(candidates_df).typed, predicates)


def deduplicate_site_lookup(lookup_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_id`` for each non-null site in a lookup sheet."""
    return first_per_key(lookup_df.filter("site IS NOT NULL"), ["site"], ["row_id"])


def build_site_lookup(
    site_master_df: DataFrame, site_aliases_df: DataFrame
) -> DataFrame:
    """Return one row per site in the site master, with its type, district and billing site.

    Both sheets are aggregated together so that invoices can be enriched with a single join.
    """
    combined_df = site_master_df.withColumnRenamed("row_id", "master_row").unionByName(
        site_aliases_df.withColumnRenamed("row_id", "alias_row"),
        allowMissingColumns=True,
    )
    extras_agg = (
        {"site_extras": "min_by(extras, master_row)"}
        if "extras" in combined_df.columns
        else {}
    )
    sites_df = aggregate(
        combined_df.filter("site IS NOT NULL"),
        ["site"],
        listed="count(master_row) > 0",
        site_type="min_by(site_type, master_row)",
        district="min_by(district, master_row)",
        billing_site="coalesce(min_by(partner_site, alias_row), site)",
        **extras_agg,
    )
    return sites_df.filter("listed").drop("listed")


def join_sites(
    eligible_df: DataFrame, sites_df: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Inner join invoices to the site lookup, defaulting a null billing group to the site type.

    If given, the unparsed rows in ``raw_df`` are used to detect hot site keys. Extras from both
    sides are preserved. Schema columns missing from both inputs are omitted.
    """
    columns = [
        f"coalesce({name}, site_type) AS {name}" if name == "billing_group" else name
        for name in schemas.PREPARED.names
        if name in eligible_df.columns or name in sites_df.columns
    ]
    if "site_extras" in sites_df.columns:
        columns.append(f"concat({get_extras_expr(eligible_df)}, site_extras) AS extras")
    return lookup_join(
        eligible_df, sites_df, ["site"], "inner", hot_keys_in=raw_df
    ).selectExpr(*columns)


def summarise_export_validation(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the export's validation results in one pass for the quarantine and row report.

    Rows are counted by their first ``failed`` check, or by ``site`` if all checks pass. Malformed
    rows are retained individually with their ``raw`` values.
    """
    failure_expr = first_failure_expr(_build_validation_predicates(settings))
    outcomes_df = ParsedInvoices(raw_df, amounts=False).screened.selectExpr(
        f"{failure_expr} AS failed",
        f"if({failure_expr} IS NULL, site, NULL) AS site",
        "raw",
        "if(well_formed, NULL, monotonically_increasing_id()) AS place",
    )
    return count_rows(outcomes_df, outcomes_df.columns)


def preparation_report(
    validation_df: DataFrame, sites_df: DataFrame, settings: Settings
) -> DataFrame:
    """Count the rows kept and dropped at each step from raw export to prepared invoices."""
    joined_df = lookup_join(
        validation_df, sites_df.selectExpr("site", "true AS listed"), ["site"]
    )
    steps = {
        name: f"failed IS DISTINCT FROM '{name}'"
        for name in _build_validation_predicates(settings)
    }
    return build_filter_funnel(
        joined_df, {**steps, "known_site": "listed"}, weight="row_count"
    )


def _build_validation_predicates(settings: Settings) -> dict[str, str]:
    return {"typed": "well_formed", **build_eligibility_predicates(settings)}


def aggregate_site_totals(prepared_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the invoice count and total for each site and purchase order."""
    return aggregate(
        prepared_df.filter("po_number IS NOT NULL"),
        [*extra_keys, *GROUP_COLUMNS, "billing_site"],
        invoice_count="count(*)",
        site_total=sum_or_zero("total"),
    )


def with_pooled_totals(totals_df: DataFrame) -> DataFrame:
    """Add the partner site, partner total and pooled total for each site and purchase order.

    A site that bills through another is pooled with the largest total among the sites that bill
    through it, so mutually mapped sites both get their combined total.

    To avoid a self-join, which would fan out on hub sites, each total is exploded to both its own
    site and its billing site. One aggregation then selects each site's own row and top partner.
    """
    exploded_df = totals_df.selectExpr(
        "*", "explode(array_distinct(array(site, billing_site))) AS receiver"
    )
    grouped_df = aggregate(
        exploded_df,
        ["receiver", "po_number"],
        own="max(if(site = receiver, struct(billing_site, invoice_count, site_total), NULL))",
        best="min(if(site = receiver, NULL, struct(-site_total AS rank, site, site_total)))",
    )
    partner_expr = "if(own.billing_site = receiver, NULL, best)"
    return grouped_df.filter("own IS NOT NULL").selectExpr(
        "receiver AS site",
        "po_number",
        "own.*",
        f"{partner_expr}.site AS partner_site",
        f"{partner_expr}.site_total AS partner_total",
        f"CAST(own.site_total + coalesce({partner_expr}.site_total, 0) AS {TOTAL_TYPE}) AS pooled_total",
    )


def po_requests(prepared_df: DataFrame) -> DataFrame:
    """Build one request per purchase order, using the billing site of its first invoice."""
    first_invoices_df = first_per_key(
        prepared_df.select("po_number", "internal_id", "billing_site"),
        ["po_number"],
        ["internal_id", "billing_site"],
    )
    column_exprs = {"location_number": "billing_site", "po_number": "po_number"}
    return project_to_layout(first_invoices_df, schemas.PO_REQUESTS, column_exprs)
