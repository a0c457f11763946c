"""Stages 5 (second half) and 6: build, track and reconcile the portal upload."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwright import schemas
from billwright.errors import InputError
from billwright.functions.dates import format_date, format_period
from billwright.functions.money import tax_flag, tax_percentage
from billwright.functions.quoting import literal
from billwright.functions.text import composite_key, contains_any_ignore_case
from billwright.operators.columns import nullify_zeros, project_to_layout
from billwright.operators.joins import lookup_join, semi_join, anti_join
from billwright.operators.ordering import detect_value_changes
from billwright.operators.sets import compare_sets
from billwright.plans.consolidation import HAS_CONSISTENT_DATES
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.plans.purchase_orders import match_lines
from billwright.settings import Settings

# Constant column values that the portal expects on every line.
UPLOAD_CONSTANTS = {
    "invoice_currency": "USD",
    "bill_to_country": "US",
    "ship_to_country": "US",
    "payee_country": "US",
    "invoice_type": "Standard",
    "line_type": "ITEM",
    "line_category": "item_code",
    "invoiced_quantity": "1",
    "unit_of_measure": "EACH",
}

# The status that marks an invoice as sent in the accounting system.
SENT_STATUS = "Portal Auto Invoice"

_NUMBER_DIGEST_EXPR = "sha2(invoice_number, 256) AS number_digest"


def build_upload_predicates(settings: Settings) -> dict[str, str]:
    """Return the upload predicates for consolidated groups, keyed by failure reason."""
    predicates = {"date_conflict": HAS_CONSISTENT_DATES, "no_number": "has_number"}
    if settings.hold_flagged:
        predicates["held_for_review"] = (
            f"NOT {contains_any_ignore_case('description', *settings.review_phrases)}"
        )
    return predicates


def upload_rows(
    submitted_df: DataFrame, line_summary_df: DataFrame, settings: Settings
) -> DataFrame:
    """Build one row per submitted group in the portal's upload schema."""
    period_expr = format_period("start_day", "end_day")
    matched_df = match_lines(
        submitted_df, line_summary_df, "first_line", settings
    ).selectExpr(
        *GROUP_COLUMNS,
        "invoice_number",
        "invoice_day",
        "start_day",
        "end_day",
        "subtotal",
        "tax_amount",
        "total",
        "coalesce(own, partner) AS po_line",
        f"{composite_key('site', 'description', period_expr, separator=' ')} AS label",
        f"{tax_percentage('tax_amount', 'subtotal')} AS tax_percentage",
    )
    column_exprs = {
        "sequence_number": "sequence_number",
        "invoice_number": "invoice_number",
        "invoice_description": "label",
        "invoice_date": format_date("invoice_day"),
        "service_start": format_date("start_day"),
        "service_end": format_date("end_day"),
        "invoice_amount": "total",
        "bill_to_entity_name": literal(settings.bill_to_entity),
        "payee_entity_name": literal(settings.payee_entity),
        "po_number": "po_number",
        "line_description": "label",
        "po_line_number": "po_line",
        "unit_price": "subtotal",
        "line_net_amount": "subtotal",
        "line_tax_percentage": "tax_percentage",
        "line_tax_amount": "tax_amount",
        "is_tax_applicable": tax_flag("tax_amount"),
        "site": "site",
        **{name: literal(value) for name, value in UPLOAD_CONSTANTS.items()},
    }
    sequenced_df = detect_value_changes(
        matched_df, "invoice_number", then_by=GROUP_COLUMNS
    )
    return nullify_zeros(
        project_to_layout(sequenced_df, schemas.STORED_UPLOAD, column_exprs)
    )


def upload_members(
    billable_df: DataFrame, submitted_df: DataFrame, group_sizes_df: DataFrame | None
) -> DataFrame:
    """Return the upload's source invoices, each with a digest of its portal invoice number."""
    digests_df = submitted_df.selectExpr(*GROUP_COLUMNS, _NUMBER_DIGEST_EXPR)
    members_df = lookup_join(
        billable_df, digests_df, GROUP_COLUMNS, "inner", hot_keys_in=group_sizes_df
    )
    return schemas.UPLOAD_MEMBERS.select(members_df)


def get_sent_members(members_df: DataFrame, upload_df: DataFrame) -> DataFrame:
    """Filter members to those in the sent upload, which may have had rows removed.

    Raises:
        InputError: If an upload row has no matching member, since its source invoices would not
            be marked as sent.
    """
    join_keys = ["po_number", "number_digest"]
    upload_keys_df = upload_df.selectExpr(
        "po_number", "invoice_number", _NUMBER_DIGEST_EXPR
    )
    if unmatched_row := anti_join(upload_keys_df, members_df, join_keys).first():
        raise InputError(
            f"No member was uploaded as {unmatched_row.invoice_number!r} on PO {unmatched_row.po_number}"
        )
    return semi_join(members_df, upload_keys_df, join_keys, hot_keys_in=members_df)


def build_tracking_records(
    members_df: DataFrame, upload_df: DataFrame, settings: Settings
) -> DataFrame:
    """Map each source invoice in the upload to its portal invoice number.

    A portal number's length can grow with its group size, so pairs are deduplicated on the digest
    and the full number is joined back afterwards.
    """
    # Null means that the source number equals the uploaded number.
    own_number_expr = "if(sha2(document_number, 256) = number_digest, NULL, document_number) AS own_number"
    pairs_df = members_df.selectExpr(own_number_expr, "number_digest").distinct()
    numbers_df = upload_df.selectExpr("invoice_number", _NUMBER_DIGEST_EXPR).distinct()
    return lookup_join(
        pairs_df, numbers_df, ["number_digest"], "inner", hot_keys_in=members_df
    ).selectExpr(
        "coalesce(own_number, invoice_number) AS source_number",
        f"{literal(SENT_STATUS)} AS invoice_sent",
        f"{format_date(literal(settings.run_date))} AS invoice_sent_date",
        "invoice_number AS portal_invoice_number",
    )


def reconcile(upload_df: DataFrame, portal_df: DataFrame) -> DataFrame:
    """Return one row indicating whether the portal has exactly the uploaded invoice numbers."""
    key = "invoice_number"
    comparison_df = compare_sets(upload_df.select(key), portal_df.select(key), key)
    return comparison_df.toDF(*schemas.RECONCILIATION.names)
