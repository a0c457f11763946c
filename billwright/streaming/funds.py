"""Streaming jobs for the two inputs to the funds check: billed totals and PO balances."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.functions.money import AMOUNT_TYPE
from billwright.layout import Layout
from billwright.operators.joins import upsert_rows, anti_join
from billwright.plans import purchase_orders
from billwright.plans.funding import with_balances
from billwright.plans.month import BillingMonth
from billwright.plans.preparation import (
    GROUP_COLUMNS,
    with_pooled_totals,
    aggregate_site_totals,
)
from billwright.settings import DEFAULTS, Settings
from billwright.sources.folders import load_file_bytes
from billwright.sources.inputs import Inputs, InputSource
from billwright.storage.scratch import checkpoint, resolve_output_folder
from billwright.storage.tables import BucketedTable, KeyedTable
from billwright.streaming.feeds import StreamManager
from billwright.streaming.invoices import prepare_invoice_stream

LINE_BALANCES = Layout(
    "line balances",
    [
        schemas.PO_NUMBER,
        schemas.SITE_KEY,
        schemas.LINE_COUNT,
        ("unknown_count", "bigint", "Lines Without Balance"),
        ("lowest_available", AMOUNT_TYPE, "Lowest Available"),
        ("first_line", "bigint", "First Line"),
    ],
)


def stream_funds_status(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    buckets: int = 32,
) -> DataFrame:
    """Update each site's running total and funding status as invoices arrive.

    A new invoice can change another site's pooled total, but only within the same purchase order.
    The status and balance tables are therefore bucketed by PO, and each micro-batch reads and
    rewrites only the affected buckets. Increase ``buckets`` for larger tables.
    """
    month = BillingMonth(
        spark, source, settings, ["site_master", "site_aliases", "po_lines"]
    )
    streams = StreamManager(month.inputs, output, every)
    status = BucketedTable(
        spark, f"{streams.folder}/status", schemas.BALANCES, "po_number", buckets
    )
    balances = BucketedTable(
        spark,
        resolve_output_folder(spark, None),
        LINE_BALANCES,
        "po_number",
        status.bucket_count,
    )
    balances.replace(month.line_summary)
    totals = aggregate_site_totals(prepare_invoice_stream(streams, month))

    def update_status(batch_df: DataFrame) -> None:
        updates_df = checkpoint(batch_df)
        if bucket_ids := set(status.buckets_of(updates_df)):
            existing_df = status.read(bucket_ids).selectExpr(*updates_df.columns)
            pooled = with_pooled_totals(
                upsert_rows(existing_df, updates_df, GROUP_COLUMNS)
            )
            status.replace(
                with_balances(pooled, balances.read(bucket_ids), settings), bucket_ids
            )

    streams.run(streams.for_each_batch(totals, "status", update_status))
    return status.read().drop("billing_site")


def stream_po_workbooks(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Ingest PO workbooks as they arrive, keeping the minimum balance per PO and site key.

    A second table, ``manifest``, records each file's load status. It includes files that Spark's
    file listing skips, such as empty files.
    """
    inputs = Inputs(spark, source)
    streams = StreamManager(inputs, output, every)
    balances = KeyedTable(
        spark, f"{streams.folder}/balances", LINE_BALANCES, purchase_orders.LINE_KEY
    )
    manifest = KeyedTable(
        spark, f"{streams.folder}/manifest", schemas.LOAD_MANIFEST, ["file_path"]
    )
    write_lock = Lock()

    def load_workbooks(files: DataFrame) -> None:
        # Each PO is one file, so its lines arrive in one micro-batch and need no streaming state.
        workbooks = purchase_orders.scan_po_workbooks(files).stored()
        lines = purchase_orders.parse_lines(workbooks.rows, settings).filter(
            "site_key != ''"
        )
        with write_lock:
            balances.upsert(purchase_orders.summarise_po_lines(lines))
            manifest.upsert(purchase_orders.load_manifest(workbooks))

    def load_skipped_files() -> None:
        if (skipped_files := streams.overlooked("po_workbooks")) is not None:
            new_files = checkpoint(
                anti_join(skipped_files, manifest.read(), manifest.keys)
            )
            if not new_files.isEmpty():
                load_workbooks(
                    load_file_bytes(new_files, inputs.location("po_workbooks"))
                )

    writer = streams.for_each_batch(
        streams.open("po_workbooks"), "balances", load_workbooks, mode="append"
    )
    load_skipped_files()
    streams.run(writer, *streams.at_every_trigger(load_skipped_files))
    return balances.read()
