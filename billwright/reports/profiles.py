"""Data profiling for the invoice export, using compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billwright.functions.dates import format_date, truncate_to_month
from billwright.functions.text import is_present, missing_to_null
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.bloom import BloomFilter
from billwright.operators.quantiles import estimate_quantiles
from billwright.plans.month import BillingMonth
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.versions import latest, publish_version

# A HyperLogLog sketch with 2**15 registers has a standard error of about 0.6%.
_HLL_PRECISION = 15


def approx_monthly_distincts(spark: SparkSession, source: InputSource) -> DataFrame:
    """Estimate distinct invoice, site and PO counts per export month and overall (``all``).

    The overall estimates merge the monthly sketches to avoid a second pass over the data.
    """
    sketch_inputs = {
        "invoice_estimate": "internal_id",
        "site_estimate": missing_to_null("site"),
        "po_estimate": missing_to_null("po_number"),
    }
    sketches = aggregate(
        Inputs(spark, source)["invoices"].selectExpr(
            "*", f"{truncate_to_month('exported_at')} AS month"
        ),
        ["month"],
        row_count="count(*)",
        **{
            name: f"hll_sketch_agg({expr}, {_HLL_PRECISION})"
            for name, expr in sketch_inputs.items()
        },
    )
    monthly = sketches.selectExpr(
        f"{format_date('month', 'yyyy-MM')} AS period",
        "row_count",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in sketch_inputs),
    )
    overall = sketches.selectExpr(
        "'all' AS period",
        "coalesce(sum(row_count), 0) AS row_count",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in sketch_inputs
        ),
    )
    return monthly.unionByName(overall)


def approx_amount_quantiles(spark: SparkSession, source: InputSource) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice totals per billing group, to set review thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    invoices = BillingMonth(spark, source).typed
    estimates = estimate_quantiles(invoices, ["billing_group"], "total", quantiles)
    return estimates.withColumnRenamed("row_count", "invoice_count")


def heavy_billing_keys(
    spark: SparkSession, source: InputSource, one_in: int = 200
) -> DataFrame:
    """Find heavy hitters: POs and sites that appear in at least ``1 / one_in`` of exported rows.

    Partial aggregation before the shuffle makes exact counts cheap to compute.
    """
    invoices = Inputs(spark, source)["invoices"]
    keys = invoices.unpivot([], ["po_number", "site"], "key_name", "key_value")
    key_counts = count_rows(
        keys.filter(is_present("key_value")), keys.columns, "row_estimate"
    )
    total_count = invoices.selectExpr("count(*)").scalar()
    return key_counts.filter(col("row_estimate") * one_in >= total_count)


def approx_portal_screen(
    spark: SparkSession, source: InputSource, output: str | None = None
) -> DataFrame:
    """Flag document numbers that may already be in the portal, to prevent duplicate uploads.

    Uses a Bloom filter, so false positives are possible but false negatives are not. The filter is
    published to ``output``, where :func:`load_portal_bloom_filter` can load it for later exports.
    """
    invoices, portal_records = Inputs(spark, source).open("invoices", "portal_echo")
    bloom = BloomFilter.of(portal_records, "invoice_number")
    document_numbers = (
        invoices.filter(is_present("document_number"))
        .select("document_number")
        .distinct()
    )
    with publish_version(spark, output, block_count=bloom.block_count) as version:
        saved_bloom = BloomFilter(
            version.save("portal_summary", bloom.blocks), bloom.block_count
        )
        screened = saved_bloom.screen(document_numbers, "document_number", "maybe_held")
        return version.save("approx_portal_screen", screened)


def load_portal_bloom_filter(spark: SparkSession, output: str) -> BloomFilter:
    """Load the latest Bloom filter published by :func:`approx_portal_screen`."""
    version = latest(spark, output)
    blocks = spark.read.parquet(f"{version.path}/portal_summary.parquet")
    return BloomFilter(blocks, version.record["block_count"])
