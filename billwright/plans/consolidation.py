"""Stage 4 and the first half of stage 5: consolidate invoices by site and purchase order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billwright import schemas
from billwright.functions.dates import common_date_or_null
from billwright.functions.money import TOTAL_TYPE, sum_or_zero
from billwright.functions.text import (
    composite_key,
    matching_labels,
    contains_any_ignore_case,
)
from billwright.operators.aggregates import aggregate, first_per_key
from billwright.operators.combining import combine_groups
from billwright.operators.joins import distinct_anti_join, lookup_join, semi_join
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.settings import Settings

NEEDS_CONSOLIDATION = "invoice_count > 1"
PLANNED_COLUMNS = ("internal_id", "document_number", "subtotal")
NUMBERING_COLUMNS = (
    "internal_id",
    "document_number",
    "invoice_date",
    "contract_start",
    "contract_end",
)
HAS_CONSISTENT_DATES = (
    "(invoice_day IS NOT NULL AND start_day IS NOT NULL AND end_day IS NOT NULL)"
)


def build_consolidation_plan(accepted: DataFrame) -> DataFrame:
    """Return the distinct accepted invoices whose site and PO group has multiple invoices."""
    to_consolidate = accepted.filter(NEEDS_CONSOLIDATION).withColumnRenamed(
        "invoice_count", "row_count"
    )
    return schemas.CONSOLIDATION_PLAN.select(to_consolidate).distinct()


def plan_totals(plan: DataFrame) -> DataFrame:
    """Sum the total and subtotal for each group in the consolidation plan."""
    return aggregate(
        plan,
        [*GROUP_COLUMNS, "group_key"],
        total=sum_or_zero("total"),
        subtotal=sum_or_zero("subtotal"),
    )


def issued_numbers(consolidation_map: DataFrame) -> DataFrame:
    """Return the first consolidated number issued for each group key."""
    return first_per_key(consolidation_map.dropna(), ["group_key"], ["row_id"]).drop(
        "row_id"
    )


def with_consolidated_number(
    invoices: DataFrame, number_lookup: DataFrame, hot_keys_in: DataFrame | None = None
) -> DataFrame:
    """Add each invoice's ``group_key`` and the ``consolidated_number`` issued for it, if any."""
    key_expr = f"{composite_key(*GROUP_COLUMNS)} AS group_key"
    key_sample = None if hot_keys_in is None else hot_keys_in.selectExpr("*", key_expr)
    return lookup_join(
        invoices.selectExpr("*", key_expr),
        number_lookup,
        ["group_key"],
        hot_keys_in=key_sample,
    )


def billable_invoices(prepared: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate prepared invoices and exclude every version of a rejected ``internal_id``."""
    return distinct_anti_join(prepared.drop("extras"), rejected, ["internal_id"])


def roll_up(
    billable: DataFrame,
    number_lookup: DataFrame,
    settings: Settings,
    group_sizes: DataFrame | None,
    text_cols: Sequence[str] = ("description",),
) -> DataFrame:
    """Aggregate to one row per site and purchase order, with the ``invoice_number`` to upload.

    Each date is null unless all invoices in the group share it. Value lists grow with group size,
    so only ``text_cols`` are collected, plus document numbers for groups with no consolidated
    number. Columns pruned from the input are skipped. ``group_sizes`` identifies hot keys.
    """
    numbered = with_consolidated_number(
        billable, number_lookup, group_sizes
    ).selectExpr(
        "*", "if(consolidated_number IS NULL, document_number, NULL) AS own_numbers"
    )
    return combine_groups(
        numbered,
        [*GROUP_COLUMNS, "group_key", "billing_site", "consolidated_number"],
        amounts=[
            name
            for name in ("subtotal", "tax_amount", "total")
            if name in billable.columns
        ],
        texts=[
            *(name for name in text_cols if name in billable.columns),
            "own_numbers",
        ],
        collapse_equal=settings.collapse_equal,
        hot_keys_in=group_sizes,
        member_count="count(*)",
        invoice_day=common_date_or_null("invoice_date"),
        start_day=common_date_or_null("contract_start"),
        end_day=common_date_or_null("contract_end"),
        has_number="count(coalesce(consolidated_number, document_number)) > 0",
    ).selectExpr(
        "* EXCEPT (own_numbers)",
        "coalesce(consolidated_number, own_numbers) AS invoice_number",
    )


def build_review_phrase_predicates(settings: Settings) -> dict[str, str]:
    """Map each lowercased review phrase to a predicate matching descriptions that contain it."""
    return {
        phrase.lower(): contains_any_ignore_case("description", phrase)
        for phrase in settings.review_phrases
    }


def build_exception_report(
    rejected: DataFrame,
    groups: DataFrame,
    billable: DataFrame,
    settings: Settings,
    group_sizes: DataFrame | None,
) -> DataFrame:
    """Return the rejected invoices, plus one row per flagged group and reason.

    Groups are flagged for missing or inconsistent dates and for each matching review phrase.
    Document numbers are collected only for flagged groups. ``group_sizes`` identifies hot keys.
    """
    common_cols = [*GROUP_COLUMNS, "document_number", "description"]
    reason_predicates = {
        "dates": f"NOT {HAS_CONSISTENT_DATES}",
        **build_review_phrase_predicates(settings),
    }
    funding_exceptions = rejected.selectExpr(
        "'invoice' AS grain",
        "'funding' AS reason",
        "internal_id",
        *common_cols,
        f"CAST(total AS {TOTAL_TYPE}) AS total",
    )
    flagged_groups = groups.filter(" OR ".join(reason_predicates.values()))
    flagged_invoices = semi_join(billable, flagged_groups, GROUP_COLUMNS, group_sizes)
    document_numbers = combine_groups(
        flagged_invoices,
        GROUP_COLUMNS,
        [],
        ["document_number"],
        hot_keys_in=group_sizes,
    )
    group_exceptions = flagged_groups.join(document_numbers, GROUP_COLUMNS).selectExpr(
        "'group' AS grain",
        f"explode({matching_labels(reason_predicates)}) AS reason",
        *common_cols,
        "total",
    )
    return funding_exceptions.unionByName(group_exceptions, allowMissingColumns=True)
