"""Data quality audits covering all months in the invoice export."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last

from billwright import schemas
from billwright.functions.dates import truncate_to_day
from billwright.functions.money import TOTAL_TYPE, ratio, tax_percentage
from billwright.functions.quoting import quote_all
from billwright.functions.text import (
    ascii_lower,
    is_present,
    matching_labels,
    contains_any_ignore_case,
    missing_to_null,
)
from billwright.operators.aggregates import (
    aggregate,
    count_rows,
    first_per_key,
    last_per_key,
)
from billwright.operators.bloom import bloom_prefilter
from billwright.operators.filters import first_failure_expr
from billwright.operators.joins import (
    ROW_WEIGHT_COLUMN,
    as_of_join,
    lookup_join,
    semi_join,
)
from billwright.operators.ordering import with_row_number, detect_value_changes
from billwright.operators.quantiles import lower_median
from billwright.plans.consolidation import build_review_phrase_predicates
from billwright.plans.month import BillingMonth
from billwright.plans.preparation import (
    GROUP_COLUMNS,
    build_eligibility_predicates,
    billing_run_date_expr,
)
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.scratch import checkpoint


def group_counts(spark: SparkSession, source: InputSource) -> DataFrame:
    """Rank site and purchase order pairs by exported row count."""
    invoices = Inputs(spark, source)["invoices"]
    counts_df = count_rows(
        invoices.filter(" AND ".join(map(is_present, GROUP_COLUMNS))), GROUP_COLUMNS
    )
    return with_row_number(counts_df, [desc("row_count"), *GROUP_COLUMNS])


def change_sequence(spark: SparkSession, source: InputSource) -> DataFrame:
    """Number export rows in upload order, with a sequence that increments per invoice number."""
    invoices = Inputs(spark, source)["invoices"].filter(is_present("document_number"))
    # Scan position breaks ties, so that heavily duplicated rows can span range partitions.
    rows_df = invoices.selectExpr(
        "internal_id",
        "document_number",
        f"{missing_to_null('po_number')} AS po_number",
        "monotonically_increasing_id() AS place",
    )
    tiebreakers = [desc_nulls_last("po_number"), "internal_id", "place"]
    return detect_value_changes(rows_df, "document_number", tiebreakers).selectExpr(
        "position",
        "internal_id",
        "document_number",
        "po_number",
        "previous_value AS previous_number",
        "sequence_number",
    )


def keyword_scan(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find invoices whose description contains a review phrase, with one row per matched phrase."""
    invoices = Inputs(spark, source)["invoices"]
    return invoices.filter(
        contains_any_ignore_case("description", *settings.review_phrases)
    ).selectExpr(
        "internal_id",
        f"explode({matching_labels(build_review_phrase_predicates(settings))}) AS phrase",
        "document_number",
        "site",
        "description",
    )


def repeated_invoice_ids(spark: SparkSession, source: InputSource) -> DataFrame:
    """Find IDs exported more than once, distinguishing exact duplicates from changed versions."""
    distinct_df = _find_duplicate_id_rows(Inputs(spark, source)["invoices"]).distinct()
    versions_df = aggregate(
        distinct_df,
        [*schemas.INVOICE.names, "row_count"],
        deliveries="count(*)",
        first_at="min(exported_at)",
        last_at="max(exported_at)",
    )
    return aggregate(
        versions_df,
        ["internal_id", "row_count"],
        distinct_rows="sum(deliveries)",
        version_count="count(*)",
        first_exported_at="min(first_at)",
        last_exported_at="max(last_at)",
    )


def invoice_corrections(spark: SparkSession, source: InputSource) -> DataFrame:
    """Return a column-level diff between the first and latest export of each invoice.

    Values are compared as raw strings, which also break ties on ``exported_at``.
    """
    value_cols = schemas.INVOICE.without("internal_id").names
    version_expr = f"struct(exported_at, {quote_all(value_cols)})"
    first_and_latest_df = aggregate(
        _find_duplicate_id_rows(Inputs(spark, source)["invoices"]),
        ["internal_id"],
        first=f"min({version_expr})",
        latest=f"max({version_expr})",
    )
    stack_args = ", ".join(
        f"'{name}', first.{name}, latest.{name}" for name in value_cols
    )
    return first_and_latest_df.selectExpr(
        "internal_id",
        f"stack({len(value_cols)}, {stack_args}) AS (column_name, first_text, latest_text)",
        "first.exported_at AS first_exported_at",
        "latest.exported_at AS last_exported_at",
    ).filter("first_text IS DISTINCT FROM latest_text")


def _find_duplicate_id_rows(invoices: DataFrame) -> DataFrame:
    # Count IDs first so that full rows are shuffled only for the few duplicated IDs.
    duplicate_ids_df = checkpoint(
        count_rows(invoices, ["internal_id"]).filter("row_count > 1")
    )
    candidates_df = bloom_prefilter(invoices, duplicate_ids_df, "internal_id")
    weights_df = duplicate_ids_df.selectExpr(
        "internal_id", f"row_count AS {ROW_WEIGHT_COLUMN}"
    )
    return lookup_join(
        candidates_df,
        duplicate_ids_df,
        ["internal_id"],
        "inner",
        hot_keys_in=weights_df,
    )


def stranded_invoices(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """List in-scope invoices that are ineligible for every monthly run and need manual billing.

    The ``reason`` is a service period that is not a whole month, or an invoice date outside the
    window of the only run that could bill it. These are the stage 1 predicates, so nothing listed
    here is ever uploaded. An ID is reported, with its latest version, only if all versions fail.
    """
    month = BillingMonth(spark, source, settings, ["invoices", "site_master"])
    output_cols = [
        "internal_id",
        "document_number",
        *GROUP_COLUMNS,
        "total",
        "run_date",
    ]
    predicates = build_eligibility_predicates(settings, "run_date")
    reason_expr = first_failure_expr(
        {
            "not_a_whole_month": predicates["contract_month"],
            "dated_outside_window": predicates["date_window"],
        }
    )
    versions_df = (
        month.typed.filter(predicates["parent_account"])
        .selectExpr("*", f"{billing_run_date_expr(settings)} AS run_date")
        .selectExpr(*output_cols, f"{reason_expr} AS reason", "exported_at")
    )
    in_scope_df = semi_join(
        versions_df, month.inputs["site_master"], ["site"], month.invoices
    )
    # Eligible versions take precedence, so any eligible version excludes its ID from the report.
    deduplicated_df = last_per_key(
        in_scope_df,
        ["internal_id"],
        ["reason IS NULL", "exported_at", *output_cols, "reason"],
    )
    return deduplicated_df.filter("reason IS NOT NULL").selectExpr(
        *output_cols, "reason"
    )


def duplicate_billing(spark: SparkSession, source: InputSource) -> DataFrame:
    """Find the same work billed for the same amount under more than one invoice ID."""
    charges_df = (
        BillingMonth(spark, source)
        .typed.filter("total > 0")
        .selectExpr(
            *GROUP_COLUMNS,
            f"{truncate_to_day('contract_start')} AS start_day",
            f"{truncate_to_day('contract_end')} AS end_day",
            "description",
            "total",
            "internal_id",
        )
    )
    grouped_df = aggregate(
        charges_df.dropna().selectExpr(
            "*", f"{ascii_lower('trim(description)')} AS service"
        ),
        [*GROUP_COLUMNS, "start_day", "end_day", "service", "total"],
        invoice_count="count(DISTINCT internal_id)",
        first_id="min(internal_id)",
        last_id="max(internal_id)",
    )
    return grouped_df.filter("invoice_count > 1").selectExpr(
        "*", f"CAST(total * (invoice_count - 1) AS {TOTAL_TYPE}) AS excess_total"
    )


def tax_audit(
    spark: SparkSession, source: InputSource, tolerance: Decimal = Decimal("0.10")
) -> DataFrame:
    """Find invoices whose total is not subtotal plus tax, or whose tax rate is an outlier.

    ``tolerance`` is the allowed deviation from the site's most common rate, in percentage points.
    """
    invoice_rates_df = checkpoint(
        BillingMonth(spark, source).typed.selectExpr(
            "internal_id",
            "site",
            "subtotal",
            "tax_amount",
            "total",
            f"CAST(total - subtotal - tax_amount AS {TOTAL_TYPE}) AS sum_gap",
            f"{tax_percentage('tax_amount', 'subtotal')} AS tax_percentage",
        )
    )
    rate_counts_df = count_rows(
        invoice_rates_df.select("site", "tax_percentage").dropna(),
        ["site", "tax_percentage"],
    )
    modal_rates_df = first_per_key(
        rate_counts_df, ["site"], ["-row_count", "tax_percentage"]
    ).selectExpr("site", "tax_percentage AS usual_percentage")
    return (
        lookup_join(
            invoice_rates_df, modal_rates_df, ["site"], hot_keys_in=invoice_rates_df
        )
        .filter(
            f"sum_gap != 0 OR abs(tax_percentage - usual_percentage) > {tolerance:f}"
        )
        .selectExpr(*invoice_rates_df.columns, "usual_percentage")
    )


def unusual_invoice_amounts(
    spark: SparkSession, source: InputSource, factor: int = 5, min_peers: int = 5
) -> DataFrame:
    """Flag charges above ``factor`` times the median for the same site and service."""
    peer_keys = ["site", "description"]
    typed_df = BillingMonth(spark, source).typed
    charges_df = checkpoint(
        typed_df.selectExpr("internal_id", *peer_keys, "total")
        .dropna()
        .filter("total > 0")
    )
    stats_df = aggregate(
        charges_df,
        peer_keys,
        peer_count="count(*)",
        low="min(total)",
        high="max(total)",
    )
    # The minimum is a lower bound on the median, so only these groups can contain an outlier.
    candidate_groups_df = stats_df.filter(
        f"peer_count >= {min_peers:d} AND high > {factor:d} * low"
    )
    candidates_df = checkpoint(
        lookup_join(
            charges_df, candidate_groups_df, peer_keys, "inner", hot_keys_in=charges_df
        )
    )
    medians_df = lower_median(candidates_df, peer_keys, "total", "peer_count").drop(
        "peer_count"
    )
    high_charges_df = candidates_df.filter(f"total > {factor:d} * low")
    return (
        lookup_join(
            high_charges_df, medians_df, peer_keys, "inner", hot_keys_in=high_charges_df
        )
        .filter(f"total > {factor:d} * median")
        .selectExpr(
            *charges_df.columns,
            "peer_count",
            "median AS median_total",
            f"{ratio('total', 'median')} AS ratio",
        )
    )


def match_credits(spark: SparkSession, source: InputSource) -> DataFrame:
    """Match each credit to the latest charge for the same site and PO that it fully reverses."""
    typed_df = BillingMonth(spark, source).typed
    entries_df = checkpoint(
        typed_df.selectExpr(
            "internal_id", *GROUP_COLUMNS, "invoice_date", "total", "abs(total) AS size"
        )
    )
    charges_df = entries_df.filter("total > 0").drop("total")
    matched_df = as_of_join(
        entries_df.filter("total < 0"),
        charges_df,
        [*GROUP_COLUMNS, "size"],
        "invoice_date",
    )
    return matched_df.selectExpr(
        "internal_id AS credit_id",
        *GROUP_COLUMNS,
        "invoice_date AS credit_date",
        "total AS credit_total",
        "match.internal_id AS charge_id",
        "match.invoice_date AS charge_date",
    )
