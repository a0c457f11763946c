"""Reports on transitive site co-location. The monthly run follows only a single hop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.money import sum_or_null, sum_or_zero, within_budget
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.filters import split
from billwright.operators.graph import connected_components, resolve_chains
from billwright.operators.joins import lookup_join, with_group_size
from billwright.plans.month import FUNDING_CHECK_INPUTS, BillingMonth
from billwright.plans.preparation import deduplicate_site_lookup
from billwright.plans.purchase_orders import LINE_KEY, with_site_key
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.scratch import checkpoint

_CAMPUS_PO = ["cluster_site", "po_number"]
_CAMPUS_KEY = ["cluster_site", "site_key"]


def cluster_sites(site_master_df: DataFrame, site_aliases_df: DataFrame) -> DataFrame:
    """Map each lookup site to ``cluster_site``, the lowest site in its connected component."""
    components_df = connected_components(site_aliases_df.select("site", "partner_site"))
    all_sites_df = site_master_df.select("site").union(
        site_aliases_df.selectExpr("stack(2, site, partner_site)")
    )
    candidates_df = components_df.toDF("site", "candidate").union(
        all_sites_df.dropna().select("site", "site")
    )
    return checkpoint(aggregate(candidates_df, ["site"], cluster_site="min(candidate)"))


def colocation_clusters(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group sites into campuses by following co-location links transitively."""
    sites_df = cluster_sites(
        *Inputs(spark, source, settings).open("site_master", "site_aliases")
    )
    clusters_df = with_group_size(sites_df, ["cluster_site"], "cluster_size")
    return clusters_df.select("site", "cluster_site", "cluster_size")


def resolve_billing_chains(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each site's final billing partner, reporting hop counts and cycles."""
    partners_df = deduplicate_site_lookup(
        Inputs(spark, source, settings)["site_aliases"]
    )
    chains_df = resolve_chains(
        partners_df.selectExpr("site AS node", "partner_site AS next")
    )
    return chains_df.toDF("site", "final_site", "hops", "loops")


def cluster_funds_check(
    spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each campus's billed total on a PO against its combined balance on that PO."""
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    sites_df = cluster_sites(month.inputs["site_master"], month.inputs["site_aliases"])
    billed_df = checkpoint(
        aggregate(
            lookup_join(month.totals, sites_df, ["site"]),
            _CAMPUS_PO,
            site_count="count(*)",
            billed_total=sum_or_zero("site_total"),
        )
    )
    site_keys_df = (
        with_site_key(sites_df, "site", settings).select(*_CAMPUS_KEY).distinct()
    )
    lines_df = _aggregate_campus_lines(
        billed_df.select(*_CAMPUS_PO), site_keys_df, month.stored("line_summary")
    )
    available_df = aggregate(
        lines_df, _CAMPUS_PO, available_total=sum_or_null("available_total")
    )
    return lookup_join(billed_df, available_df, _CAMPUS_PO).selectExpr(
        "*", f"{within_budget('billed_total', 'available_total')} AS within_budget"
    )


def _aggregate_campus_lines(
    billed_df: DataFrame, site_keys_df: DataFrame, line_summary_df: DataFrame
) -> DataFrame:
    """Return the line totals for the site keys shared by each billed campus and PO pair.

    Blanket POs and large campuses both have many site keys. To limit join fan-out, each pair is
    joined to the side with fewer keys first, and those keys are then looked up on the other side.
    """
    lines_df = line_summary_df.select(*LINE_KEY, "available_total")
    counts_df = lookup_join(
        billed_df,
        count_rows(site_keys_df, ["cluster_site"], "campus_keys"),
        ["cluster_site"],
    )
    counts_df = lookup_join(
        counts_df,
        count_rows(lines_df, ["po_number"], "po_keys"),
        ["po_number"],
        "inner",
    )
    small_campus_df, small_po_df = split(
        checkpoint(counts_df), "campus_keys <= po_keys"
    )
    by_campus_df = lookup_join(
        small_campus_df.join(site_keys_df, "cluster_site"), lines_df, LINE_KEY, "inner"
    )
    by_po_df = lookup_join(
        small_po_df.join(lines_df, "po_number"), site_keys_df, _CAMPUS_KEY, "inner"
    )
    return by_campus_df.unionByName(by_po_df)
