"""Jobs that validate a month's exports and publish them for downstream systems."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from billwright.errors import InputError
from billwright.functions.quoting import literal, quote, quote_all
from billwright.jobs import outputs
from billwright.jobs.monthly_run import MonthlyRun
from billwright.jobs.outputs import Output, write_outputs
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.sets import compare_rows
from billwright.plans.month import RECONCILIATION_INPUTS, BillingMonth
from billwright.settings import DEFAULTS, Settings
from billwright.sinks.text import write_csv
from billwright.sources.folders import read_folder, spread
from billwright.sources.inputs import InputSource
from billwright.sources.workbooks import scan_cells
from billwright.storage.files import is_skipped_by_spark, list_files
from billwright.storage.placing import concat_part_files
from billwright.storage.scratch import checkpoint, resolve_output_folder
from billwright.storage.versions import VersionedFolder

# Maximum number of characters that spreadsheet applications display in a cell.
MAX_CELL_CHARS = 32_767

# File names expected by downstream systems.
WORKBOOK_STEMS = {
    "po_requests": outputs.PO_REQUESTS,
    "po_lines": outputs.COMBINED_PO_LINES,
    "upload": outputs.UPLOAD,
}
TRACKING_FILE = "tracking.csv"
RECONCILIATION_FILE = "invoices_match.txt"

# Settings for the example month, with the two header overrides its downstream systems require.
EXAMPLE_HANDOVER = replace(
    DEFAULTS,
    headers={
        "requests.current_quarter_po": "Master.Current Quarter PO.2",
        "tracking.source_number": "Ledger Invoice Number",
    },
)


def verify_run_files(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare every CSV and workbook export of a monthly run with its source table.

    An existing run in ``output`` is never modified, regardless of the settings; its completed
    stages are validated. If no run exists, the month is run first. A valid export has zero
    ``missing_rows`` and ``extra_rows``. ``long_rows`` counts workbook rows with a cell that is
    written in full but exceeds the spreadsheet limit, such as a very large group's description.
    """
    run = MonthlyRun(spark, source, output, settings)
    if not run.was_started():
        run.start()
    month = run.written_month()
    comparisons = (
        _compare_export(getattr(month, export.table), run.read_back(export), export)
        for stage in run.finished_stages()
        for export in stage.outputs
        if export.format in ("csv", "xlsx")
    )
    return reduce(DataFrame.unionByName, comparisons)


def _compare_export(
    source_df: DataFrame, found: DataFrame, export: Output
) -> DataFrame:
    expected = source_df.select(found.columns)
    long_row_predicate = "false"
    if export.format == "xlsx":
        # Worksheets do not distinguish empty strings from nulls.
        expected = expected.replace("", None)
        string_columns = (
            quote(name) for name, dtype in found.dtypes if dtype == "string"
        )
        long_row_predicate = " OR ".join(
            f"length({column}) > {MAX_CELL_CHARS}" for column in string_columns
        )
    return compare_rows(expected, found, long_rows=long_row_predicate).selectExpr(
        f"'{export.name}' AS output_name",
        f"'{export.format}' AS file_format",
        "right_count AS row_count",
        "left_only AS missing_rows",
        "right_only AS extra_rows",
        "long_rows",
    )


def publish_handover_files(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = EXAMPLE_HANDOVER,
) -> DataFrame:
    """Publish the PO request, PO line, upload, tracking and reconciliation files at fixed paths.

    Each is a single file directly under ``output``; rows beyond the sheet limit roll over to
    ``upload-2.xlsx`` and so on. Republishing overwrites these files and truncates workbooks that
    are no longer needed to their header. Every version is retained under ``output/publications``,
    and files this job did not publish are never overwritten. Returns per-column statistics.
    """
    month = BillingMonth(spark, source, settings, RECONCILIATION_INPUTS)
    folder = resolve_output_folder(spark, output)
    publications = VersionedFolder(spark, f"{folder}/publications")
    previous_files = (
        current.record["files"] if (current := publications.current()) else []
    )
    with publications.publish() as version:
        parts_by_file = _write_parts(month, version.path, previous_files)
        existing_files = {entry.base_name for entry in list_files(spark, folder)}
        if conflicts := sorted(
            existing_files & parts_by_file.keys() - set(previous_files)
        ):
            raise InputError(
                f"{folder}/{conflicts[0]} was not published here, so it is not replaced"
            )
        version.record["files"] = sorted(parts_by_file)
        multiline = _tracking_has_line_breaks(month)
    concat_part_files(spark, folder, parts_by_file)

    cells = {
        TRACKING_FILE: _read_csv_cells(spark, f"{folder}/{TRACKING_FILE}", multiline)
    }
    workbooks = read_folder(spark, folder)
    for stem in WORKBOOK_STEMS:
        matches_stem = workbooks["file_path"].isin(
            [name for name in parts_by_file if name.startswith(stem)]
        )
        cells[f"{stem}.xlsx"] = scan_cells(workbooks.filter(matches_stem))
    return checkpoint(
        reduce(DataFrame.unionByName, map(_measure_columns, cells, cells.values()))
    )


def _write_parts(
    month: BillingMonth, folder: str, previous_files: list[str]
) -> dict[str, list[str]]:
    """Write the tables concurrently and return the part file paths for each output file."""
    spark, settings = month.spark, month.settings

    def list_part_files(path: str) -> list[str]:
        return [
            entry.path
            for entry in list_files(spark, path)
            if not is_skipped_by_spark(entry)
        ]

    def ensure_header_parts(output: Output) -> list[str]:
        layout = output.exported_layout(settings.headers)
        if not list_part_files(output.path(f"{folder}/headers")):
            output.export(
                output.layout.empty(spark), layout, f"{folder}/headers", settings
            )
        return list_part_files(output.path(f"{folder}/headers"))

    required = [
        *outputs.ROLL_UP_OUTPUTS,
        *WORKBOOK_STEMS.values(),
        outputs.MEMBERS,
        outputs.RECONCILIATION_RESULT,
    ]
    write_outputs(month, required, folder)
    tracking_path = outputs.TRACKING.path(folder)
    write_csv(month.tracking, tracking_path, outputs.TRACKING.layout, header=False)

    parts_by_file = {
        TRACKING_FILE: ensure_header_parts(outputs.TRACKING)
        + list_part_files(tracking_path)
    }
    for stem, output in WORKBOOK_STEMS.items():
        workbooks = list_part_files(output.path(folder))
        for index in count():
            name = f"{stem}-{index + 1}.xlsx" if index else f"{stem}.xlsx"
            if index >= len(workbooks) and name not in previous_files:
                break
            parts_by_file[name] = workbooks[index : index + 1] or ensure_header_parts(
                output
            )
    return parts_by_file | {
        RECONCILIATION_FILE: list_part_files(outputs.RECONCILIATION_RESULT.path(folder))
    }


def _tracking_has_line_breaks(month: BillingMonth) -> bool:
    """Return whether any header or value in the tracking file contains a line break."""
    layout = outputs.TRACKING.exported_layout(month.settings.headers)
    if any("\r" in header or "\n" in header for header in layout.headers):
        return True
    has_line_break = rf"concat_ws('', {quote_all(layout.names)}) RLIKE r'[\r\n]'"
    return not month.tracking.filter(has_line_break).isEmpty()


def _read_csv_cells(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read a CSV file in the :func:`scan_cells` format, assigning row 2 to all data records.

    A ``multiline`` file is not splittable, so its records are repartitioned after parsing.
    """
    records = spark.read.csv(path, header=True, escape='"', multiLine=multiline)
    if multiline:
        records = spread(records)
    headers = ", ".join(map(literal, records.columns))
    header_cells = spark.range(1).selectExpr(
        "1 AS row", f"posexplode(array({headers}))"
    )
    data_cells = records.selectExpr(
        "2 AS row", f"posexplode(array({quote_all(records.columns)}))"
    )
    return header_cells.union(data_cells).selectExpr(
        "row", "pos + 1 AS position", "col AS text"
    )


def _measure_columns(file_name: str, cells: DataFrame) -> DataFrame:
    # Pre-aggregate by value: max() on a string column would otherwise make Spark sort every cell.
    flagged_cells = cells.selectExpr("position", "row > 1 AS is_data", "text")
    value_counts = count_rows(flagged_cells, flagged_cells.columns, "cells")
    is_populated = "is_data AND text != ''"
    partial_counts = aggregate(
        value_counts.selectExpr("*", "if(is_data, NULL, text) AS header"),
        ["position", "header"],
        row_count="sum(if(is_data, cells, 0))",
        filled_count=f"sum(if({is_populated}, cells, 0))",
        distinct_count=f"count_if({is_populated})",
    )
    count_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in partial_counts.columns[2:]
    }
    column_stats = aggregate(
        partial_counts, ["position"], header="max(header)", **count_exprs
    )
    return column_stats.selectExpr(
        f"{literal(file_name)} AS file_name", "int(position)", "* EXCEPT (position)"
    )
