"""Data quality reports for the site lookup tables and the billing that depends on them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.money import sum_or_zero
from billwright.functions.text import is_present, normalize_code, prefix_key
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.columns import (
    drop_columns,
    prefix_columns,
    rename_columns,
    strip_column_suffixes,
)
from billwright.operators.fuzzy import fuzzy_match_codes
from billwright.operators.joins import lookup_join, anti_join
from billwright.plans.month import PREPARATION_INPUTS, BillingMonth
from billwright.plans.preparation import deduplicate_site_lookup
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.scratch import checkpoint

# Default billing site for rows with a null site.
PLACEHOLDER_SITE = "AAAA"


def attach_site_columns(
    spark: SparkSession,
    source: InputSource,
    settings: Settings = DEFAULTS,
    drop: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
    cut_suffixes: bool = False,
) -> DataFrame:
    """Left join the exported rows to the site master and site alias lookups.

    Lookup columns are prefixed with ``master_`` and ``alias_``. To match a downstream schema,
    columns can then be dropped, renamed and stripped of their last underscore-delimited suffix,
    in that order. Changes that produce duplicate column names are rejected.
    """
    invoices, site_master, site_aliases = Inputs(spark, source, settings).open(
        *PREPARATION_INPUTS
    )
    master = _prefix_lookup_columns(site_master, "master_")
    aliases = _prefix_lookup_columns(site_aliases, "alias_")
    lookups = master.join(aliases, "site", "full")
    billing_site_expr = f"coalesce(alias_partner_site, site, '{PLACEHOLDER_SITE}')"
    enriched = lookup_join(
        invoices, lookups, ["site"], hot_keys_in=invoices
    ).selectExpr(
        "internal_id",
        "site",
        "master_site",
        "master_site_type",
        "master_district",
        "alias_partner_site",
        f"{billing_site_expr} AS billing_site",
        f"{prefix_key(billing_site_expr, settings.site_key_length)} AS billing_key",
    )
    renamed = rename_columns(drop_columns(enriched, drop), rename or {})
    return strip_column_suffixes(renamed) if cut_suffixes else renamed


def _prefix_lookup_columns(lookup: DataFrame, prefix: str) -> DataFrame:
    prefixed = prefix_columns(
        drop_columns(deduplicate_site_lookup(lookup), ["row_id"]), prefix
    )
    return prefixed.selectExpr("*", f"{prefix}site AS site")


def lookup_conflicts(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate keys in the lookup tables and the row that the jobs use for each key."""
    master, aliases, consolidation_map = Inputs(spark, source, settings).open(
        "site_master", "site_aliases", "consolidation_map"
    )
    lookups = [
        master.selectExpr("'site_master'", "site", "site_type", "row_id"),
        aliases.selectExpr("'site_aliases'", "site", "partner_site", "row_id"),
        consolidation_map.dropna().selectExpr(
            "'consolidation_map'", "group_key", "consolidated_number", "row_id"
        ),
    ]
    keys = ["lookup", "lookup_key"]
    entries = (
        reduce(DataFrame.union, lookups)
        .toDF(*keys, "value", "row_id")
        .dropna(subset=keys)
    )
    value_counts = aggregate(
        entries, [*keys, "value"], times="count(*)", row_id="min(row_id)"
    )
    return aggregate(
        value_counts,
        keys,
        row_count="sum(times)",
        value_count="count(*)",
        kept_row_id="min(row_id)",
        kept_value="min_by(value, row_id)",
    ).filter("row_count > 1")


def unknown_sites(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the month's invoices that are dropped because their site is not in the site master."""
    month = BillingMonth(spark, source, settings, ["invoices", "site_master"])
    site_totals = aggregate(
        month.eligible,
        ["site"],
        invoice_count="count(*)",
        po_count="count(DISTINCT po_number)",
        dropped_total=sum_or_zero("total"),
    )
    return anti_join(site_totals, month.inputs["site_master"], ["site"])


def suggest_site_matches(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a site master entry within an edit distance of one for each unknown site code."""
    invoices, site_master = Inputs(spark, source, settings).open(
        "invoices", "site_master"
    )
    code_expr = f"{normalize_code('site')} AS code"
    known_sites = site_master.select("site").dropna().distinct()
    site_counts = count_rows(
        invoices.filter(is_present("site")), ["site"], "invoice_count"
    )
    unmatched = checkpoint(
        lookup_join(site_counts, known_sites, ["site"], "left_anti").selectExpr(
            "*", code_expr
        )
    )
    matches = fuzzy_match_codes(
        unmatched, known_sites.selectExpr(code_expr, "site AS label")
    )
    return lookup_join(unmatched, matches, ["code"]).selectExpr(
        "site",
        "invoice_count",
        "label AS suggested_site",
        "distance",
        "coalesce(candidate_count, 0) AS candidate_count",
    )
