"""Streaming jobs that prepare, deduplicate and aggregate invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.functions.dates import truncate_to_day
from billwright.functions.money import TOTAL_TYPE, sum_or_zero
from billwright.functions.quoting import quote_all
from billwright.layout import Layout
from billwright.operators.aggregates import aggregate, deduplicate_within_batches
from billwright.plans.invoices import ParsedInvoices
from billwright.plans.month import BillingMonth
from billwright.plans.preparation import join_sites, get_eligible_invoices
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.tables import KeyedTable
from billwright.streaming.feeds import StreamManager

TRAILING_TOTALS = Layout(
    "trailing totals",
    [
        ("run_date", "date", "Run Date"),
        schemas.BILLING_GROUP,
        schemas.INVOICE_COUNT,
        ("window_total", TOTAL_TYPE, "Window Total"),
    ],
)


def prepare_invoice_stream(streams: StreamManager, month: BillingMonth) -> DataFrame:
    """Apply stage 1 to the invoice stream, using a startup snapshot of the site lookups."""
    eligible_df = get_eligible_invoices(streams.open("invoices"), month.settings)
    return join_sites(eligible_df, month.stored("sites"), streams.recent("invoices"))


def stream_prepare_invoices(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Prepare incoming invoices, append them to a table and quarantine malformed rows."""
    month = BillingMonth(spark, source, settings)
    streams = StreamManager(month.inputs, output, every)
    streams.run(
        streams.append(prepare_invoice_stream(streams, month), "prepared"),
        streams.append(
            ParsedInvoices(streams.open("invoices")).quarantine, "quarantine"
        ),
    )
    return streams.read_appended("prepared", schemas.PREPARED)


def stream_dedup_invoices(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the stream, emitting each invoice version once however late duplicates arrive.

    The state store holds only the ID and a SHA-256 digest of each version, not the full row.
    """
    streams = StreamManager(Inputs(spark, source), output, every)
    typed_df = schemas.INVOICE.select(ParsedInvoices(streams.open("invoices")).typed)
    digest_expr = (
        f"unhex(sha2(to_json(struct({quote_all(typed_df.columns)})), 256)) AS version"
    )
    hashed_df = deduplicate_within_batches(typed_df).selectExpr("*", digest_expr)
    deduplicated_df = hashed_df.dropDuplicates(["internal_id", "version"])
    streams.run(streams.append(deduplicated_df.drop("version"), "versions"))
    return streams.read_appended("versions", schemas.INVOICE)


def stream_trailing_billing(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Maintain trailing-window billing totals per run date and billing group.

    The state store holds daily totals. Only these few pre-aggregated rows, rather than individual
    invoices, are exploded into windows.
    """
    streams = StreamManager(Inputs(spark, source), output, every)
    table = KeyedTable(
        spark,
        f"{streams.folder}/totals",
        TRAILING_TOTALS,
        ["run_date", "billing_group"],
    )
    typed_df = ParsedInvoices(streams.open("invoices")).typed
    day = truncate_to_day("invoice_date")
    # A run's cutoff is 00:00 on its run date, so later timestamps first count in the next run.
    bounds_df = typed_df.filter("invoice_date IS NOT NULL").selectExpr(
        f"date_add({day}, int(invoice_date > CAST({day} AS TIMESTAMP_NTZ))) AS first_run",
        f"date_add({day}, {settings.window_days}) AS last_run",
        "billing_group",
        "total",
    )
    daily_totals = aggregate(
        bounds_df.filter("first_run <= last_run"),
        ["first_run", "last_run", "billing_group"],
        invoice_count="count(*)",
        total="sum(total)",
    )

    def write_window_totals(batch_df: DataFrame) -> None:
        exploded_df = batch_df.selectExpr(
            "*", "explode(sequence(0, datediff(last_run, first_run))) AS days"
        )
        window_totals = aggregate(
            exploded_df.selectExpr("*", "date_add(first_run, days) AS run_date"),
            table.keys,
            invoice_count="sum(invoice_count)",
            window_total=sum_or_zero("total"),
        )
        table.replace(window_totals)

    streams.run(
        streams.for_each_batch(
            daily_totals, "totals", write_window_totals, mode="complete"
        )
    )
    return table.read()
