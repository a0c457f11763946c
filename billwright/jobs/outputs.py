"""Output definitions for a billing month: names, schemas and export formats."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from billwright import schemas
from billwright.layout import Layout
from billwright.plans.month import BillingMonth
from billwright.session import background
from billwright.settings import Settings
from billwright.sinks.text import write_csv, write_boolean_flag
from billwright.sinks.workbooks import write_workbooks
from billwright.sources.csv import read_csv
from billwright.sources.folders import read_folder
from billwright.sources.workbooks import SheetSpec, scan_workbooks


@dataclass(frozen=True)
class Output:
    """Definition of an output dataset.

    Attributes:
        name: Base name of its folders, without the format extension.
        table: Name of the source table on :class:`BillingMonth`.
        layout: Output schema.
        format: Export format for users and downstream systems, or None if not exported.
        order: Sort columns for workbooks; a leading minus means descending.
        stored: Whether to materialize the table first, for its export and downstream tables.
        internal: Stored columns to exclude from the export.
        shows_extras: Whether to include extra invoice columns when ``carry_extras`` is enabled.
    """

    name: str
    table: str
    layout: Layout
    format: Literal["parquet", "csv", "xlsx", "txt"] | None = None
    order: tuple[str, ...] = ()
    stored: bool = True
    internal: tuple[str, ...] = ()
    shows_extras: bool = False

    def stored_layout(self, settings: Settings) -> Layout:
        """Return the layout of the stored table."""
        if self.shows_extras and settings.carry_extras:
            return Layout(self.layout.name, [*self.layout, schemas.EXTRAS])
        return self.layout

    def exported_layout(self, headers: Mapping[str, str]) -> Layout:
        """Return the declared export layout with the given header overrides applied."""
        return self.layout.without(*self.internal).headed(headers, self.table)

    def path(self, folder: str) -> str:
        """Return the export path under ``folder``."""
        return f"{folder}/{self.name}.{self.format}"

    def export(
        self, df: DataFrame, layout: Layout, folder: str, settings: Settings
    ) -> None:
        """Write the layout's columns in this output's format."""
        match self.format:
            case "parquet":
                layout.select(df).write.parquet(self.path(folder))
            case "csv":
                write_csv(df, self.path(folder), layout)
            case "xlsx":
                sort_keys = [_parse_sort_key(name) for name in self.order]
                write_workbooks(
                    df, self.path(folder), layout, sort_keys, settings.rows_per_workbook
                )
            case "txt":
                write_boolean_flag(df, self.path(folder), flag=layout.names[-1])

    def read_back(self, spark: SparkSession, layout: Layout, folder: str) -> DataFrame:
        """Read the layout's columns from the exported CSV files or workbooks."""
        if self.format == "csv":
            return read_csv(spark, self.path(folder), layout)
        scan = scan_workbooks(read_folder(spark, self.path(folder)), SheetSpec(layout))
        return layout.select(scan.rows)


def _parse_sort_key(name: str) -> Column:
    return desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)


_PO_SORT_KEYS = ("po_number", "site", "internal_id")

PREPARED = Output(
    "prepare_invoices", "prepared", schemas.PREPARED, "csv", shows_extras=True
)
QUARANTINE = Output(
    "quarantine", "quarantine", schemas.QUARANTINE, "parquet", stored=False
)
POOLED_TOTALS = Output(
    "pooled_site_totals",
    "pooled",
    schemas.POOLED_TOTALS,
    "csv",
    internal=("invoice_count",),
)
PO_REQUESTS = Output(
    "po_request_list", "requests", schemas.PO_REQUESTS, "xlsx", ("po_number",)
)
PO_LINES = Output("parse_po_lines", "lines", schemas.PO_LINES)
COMBINED_PO_LINES = Output(
    "combined_po_lines",
    "combined_lines",
    Layout(
        "combined PO lines",
        [*schemas.COMBINED_PO_LINES, schemas.SRC_FILE, schemas.SRC_ROW],
    ),
    "xlsx",
    ("src_file", "src_row"),
    internal=("src_file", "src_row"),
)
LOAD_MANIFEST = Output(
    "po_load_manifest", "load_manifest", schemas.LOAD_MANIFEST, "parquet", stored=False
)
BALANCES = Output(
    "po_balances", "balances", schemas.BALANCES, "csv", internal=("invoice_count",)
)
CHECKED = Output("check_funds", "checked", schemas.CHECKED, shows_extras=True)
ACCEPTED = Output(
    "accepted", "accepted", schemas.CHECKED, "csv", stored=False, shows_extras=True
)
REFUSED = Output(
    "funding_exceptions",
    "refused",
    schemas.REFUSED,
    "xlsx",
    _PO_SORT_KEYS,
    stored=False,
    shows_extras=True,
)
PLAN = Output(
    "plan_consolidation", "plan", schemas.CONSOLIDATION_PLAN, "xlsx", _PO_SORT_KEYS
)
PLAN_TOTALS = Output(
    "consolidation_totals",
    "plan_totals",
    schemas.CONSOLIDATION_TOTALS,
    "xlsx",
    ("site", "po_number"),
)
MEMBERS = Output("upload_members", "members", schemas.UPLOAD_MEMBERS, "parquet")
BILLABLE = Output("billable_invoices", "billable", schemas.PREPARED)
GROUPS = Output("groups", "groups", schemas.STORED_GROUPS)
EXCEPTIONS = Output(
    "exception_report",
    "exceptions",
    schemas.EXCEPTIONS,
    "xlsx",
    ("reason", *_PO_SORT_KEYS),
)
UPLOAD = Output(
    "build_upload",
    "upload",
    schemas.STORED_UPLOAD,
    "xlsx",
    ("invoice_number", "-po_number", "site"),
    internal=("site",),
)
TRACKING = Output("tracking_records", "tracking", schemas.TRACKING, "csv", stored=False)
RECONCILIATION_RESULT = Output(
    "reconcile_upload", "reconciliation", schemas.RECONCILIATION, "txt"
)


def row_report(table: str) -> Output:
    """Return the output definition for a stage's kept and dropped row counts."""
    return Output("row_report", table, schemas.ROW_REPORT, "parquet", stored=False)


# Compute the quarantine first, because the same pass also detects skewed site keys.
PREPARATION_OUTPUTS = (
    QUARANTINE,
    row_report("preparation_report"),
    PREPARED,
    PO_REQUESTS,
    POOLED_TOTALS,
)
ROLL_UP_OUTPUTS = (BILLABLE, GROUPS)


def write_outputs(
    month: BillingMonth,
    outputs: Iterable[Output],
    folder: str,
    store_output: Callable[[Output], None] | None = None,
) -> None:
    """Build the outputs in order, exporting each in the background while the next is computed.

    ``store_output`` writes an output's table as Parquet and registers it with ``month``. If it is
    omitted, tables are checkpointed instead.
    """
    with background(month.spark) as submit:
        for output in outputs:
            if output.stored and store_output:
                store_output(output)
            df = (
                month.stored(output.table)
                if output.stored
                else getattr(month, output.table)
            )
            if not output.format or (
                output.format == "parquet" and output.stored and store_output
            ):
                continue
            layout = output.exported_layout(month.settings.headers)
            if output.shows_extras and month.settings.carry_extras:
                extras = month.extra_columns
                df, layout = extras.spread(df), extras.added_to(layout)
            submit(output.export, df, layout, folder, month.settings)
