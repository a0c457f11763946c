"""Streaming reconciliation of invoices against portal receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.layout import Layout
from billwright.operators.aggregates import aggregate, deduplicate_within_batches
from billwright.plans.consolidation import with_consolidated_number
from billwright.plans.month import BillingMonth
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.tables import KeyedTable
from billwright.streaming.feeds import StreamManager
from billwright.streaming.invoices import prepare_invoice_stream

RECEIPTS = Layout(
    "receipts",
    [
        ("expected_number", "string", "Expected Number"),
        schemas.INVOICE_COUNT,
        ("receipt_count", "bigint", "Receipt Count"),
        ("first_received_at", "timestamp_ntz", "First Received"),
    ],
)


def stream_portal_receipts(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Count portal receipts for each invoice number expected in the billing month.

    A ``receipt_count`` of 0 means unconfirmed. Uses a union and aggregation instead of a
    stream-stream join: either side may arrive first, and state holds counts, not buffered rows.
    """
    month = BillingMonth(
        spark, source, settings, ["site_master", "site_aliases", "consolidation_map"]
    )
    streams = StreamManager(month.inputs, output, every)
    table = KeyedTable(
        spark, f"{streams.folder}/receipts", RECEIPTS, ["expected_number"]
    )
    prepared = prepare_invoice_stream(streams, month).filter("po_number IS NOT NULL")
    numbered = with_consolidated_number(
        prepared, month.stored("issued_numbers"), hot_keys_in=streams.recent("invoices")
    )
    key_expr = "coalesce(consolidated_number, document_number) AS expected_number"
    expected = deduplicate_within_batches(
        numbered.selectExpr(key_expr, "internal_id")
    ).distinct()
    received = streams.open("portal_echo").withColumnRenamed(
        "invoice_number", "expected_number"
    )
    counts = aggregate(
        expected.unionByName(received, allowMissingColumns=True).dropna(
            subset=table.keys
        ),
        table.keys,
        invoice_count="count(internal_id)",
        receipt_count="count_if(internal_id IS NULL)",
        first_received_at="min(received_at)",
    )
    streams.run(
        streams.for_each_batch(
            counts.filter("invoice_count > 0"), "receipts", table.upsert
        )
    )
    return table.read()
