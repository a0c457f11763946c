"""Reports on discrepancies between the upload, the consolidated numbers and the portal's records."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.money import sum_or_null
from billwright.functions.text import composite_key, normalize_code
from billwright.operators.aggregates import aggregate
from billwright.operators.filters import split
from billwright.operators.joins import lookup_join, with_group_size, anti_join
from billwright.operators.sets import count_keys_by_side
from billwright.plans.month import RECONCILIATION_INPUTS, UPLOAD_INPUTS, BillingMonth
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint


def portal_differences(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the invoice numbers that appear only in the upload or only in the portal."""
    month = BillingMonth(spark, source, settings, RECONCILIATION_INPUTS)
    key_counts = count_keys_by_side(
        month.submitted.select("invoice_number", "total"),
        month.inputs["portal_echo"].select("invoice_number"),
        "invoice_number",
        # The upload shows an amount of zero as blank.
        amount=sum_or_null("if(total = 0, NULL, total)"),
    )
    return key_counts.filter("left_rows = 0 OR right_rows = 0").selectExpr(
        "invoice_number",
        "if(left_rows > 0, 'upload_only', 'portal_only') AS side",
        "left_rows + right_rows AS row_count",
        "amount",
    )


def portal_near_misses(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find uploaded invoice numbers that match the portal only after trimming and normalizing case.

    These appear to be missing, but uploading them again would double-bill. ``spelling_count`` is
    the number of variants in the portal, and ``portal_number`` is the one that sorts first.
    """
    differences = checkpoint(portal_differences(spark, source, settings))
    upload_only, portal_only = split(
        differences.selectExpr("*", f"{normalize_code('invoice_number')} AS code"),
        "side = 'upload_only'",
    )
    portal_variants = aggregate(
        portal_only,
        ["code"],
        portal_number="min(invoice_number)",
        spelling_count="count(*)",
    )
    return lookup_join(upload_only, portal_variants, ["code"], "inner").select(
        "invoice_number", "amount", "portal_number", "spelling_count"
    )


def consolidated_number_audit(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the consolidated numbers against the month's groups before upload.

    The ``problem`` column is ``no_number`` for a multi-invoice group with no consolidated number,
    ``shared_number`` for a group whose number is also assigned to another group, and ``stale_key``
    for a number whose site and purchase order have no billing this month.
    """
    month = BillingMonth(spark, source, settings, UPLOAD_INPUTS)
    groups = checkpoint(
        month.groups.select("group_key", "consolidated_number", "member_count")
    )
    numbered, unnumbered = split(groups, "consolidated_number IS NOT NULL")
    numbered_with_counts = with_group_size(numbered, ["consolidated_number"], "sharing")
    billed_keys = month.balances.selectExpr(
        f"{composite_key(*GROUP_COLUMNS)} AS group_key"
    )
    problems = {
        "no_number": unnumbered.filter("member_count > 1"),
        "shared_number": numbered_with_counts.filter("sharing > 1").drop("sharing"),
        "stale_key": anti_join(month.issued_numbers, billed_keys, ["group_key"]),
    }
    labeled_problems = (
        df.selectExpr(f"'{name}' AS problem", "*") for name, df in problems.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_problems
    )
