"""Write a DataFrame to single-sheet XLSX workbooks on the executors.

Spark renders the cell XML, and each task streams its rows into as many workbooks as needed. Tasks
write to attempt-specific staging paths; only files from successful attempts are committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby
from math import ceil
from typing import Any, NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from billwright.functions.quoting import quote
from billwright.layout import Field, Layout
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join
from billwright.operators.ordering import with_row_number
from billwright.settings import ROWS_PER_SHEET
from billwright.sinks.xlsx import (
    DATE_STYLE,
    ROW_NUMBER_PLACEHOLDER,
    TIMESTAMP_STYLE,
    write_workbook,
)
from billwright.storage.files import list_folder, resolve_filesystem

# Wide rows can fill a sheet before the row limit: it must stay below the 2 GiB non-ZIP64 limit.
_BYTES_PER_SHEET = 1_500_000_000

# File name prefix for rows with a null group key.
NULL_GROUP_STEM = "no-group"

_TEXT_CELL_TAGS = (' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")


class Workbook(NamedTuple):
    """Metadata for a written workbook."""

    file_name: str
    group: str | None
    row_count: int


def write_workbooks(
    df: DataFrame,
    folder: str,
    layout: Layout,
    order_by: Sequence[Column | str],
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> list[Workbook]:
    """Write rows in the given order, rolling over to a new workbook when a sheet is full.

    Every workbook except the last is full, and file names sort in row order.
    ``df`` is evaluated more than once, so materialize it first. An empty DataFrame produces one
    header-only workbook.
    """
    writer = _Writer.into(df, folder, layout, rows_per_sheet)
    row_count = df.count()
    if row_count <= rows_per_sheet:
        sorted_df = (
            df.repartition(1)
            .sortWithinPartitions(*order_by)
            .selectExpr("*", "0L AS _sheet")
        )
    else:
        sorted_df = _partition_sheets_round_robin(
            _with_position(df, order_by), row_count, rows_per_sheet
        )
    return writer.write(sorted_df, stem="'part'", group="NULL") or [
        writer.write_header_only()
    ]


def write_grouped_workbooks(
    df: DataFrame,
    folder: str,
    layout: Layout,
    group_col: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> list[Workbook]:
    """Write separate workbooks for each value of the string column ``group_col``, including null.

    Each group uses as few workbooks as possible, and a large group's workbooks are written in
    parallel. File names start with the sanitized value and a hash that prevents collisions
    between similar values.
    """
    writer = _Writer.into(df, folder, layout, rows_per_sheet)
    slug = f"left(regexp_replace({quote(group_col)}, '[^A-Za-z0-9]+', '-'), 40)"
    digest = f"left(sha2({quote(group_col)}, 256), 16)"
    stem = f"coalesce('group-' || {slug} || '-' || {digest}, '{NULL_GROUP_STEM}')"
    numbered_df = _with_position(
        layout.select(df).selectExpr("*", f"{stem} AS _stem"), ["_stem"]
    )
    offsets_df = aggregate(numbered_df, ["_stem"], _first="min(_position)")
    joined_df = lookup_join(numbered_df, offsets_df, ["_stem"], hot_keys_in=numbered_df)
    sorted_df = _partition_by_sheet(
        joined_df, ["_stem"], "_position - _first", rows_per_sheet
    )
    return writer.write(sorted_df, "_stem", quote(group_col))


def _with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Break ties by scan position so that many rows with the same sort key can span tasks.
    indexed_df = df.selectExpr("*", "monotonically_increasing_id() AS _place")
    return with_row_number(indexed_df, [*order_by, "_place"], "_position")


def _partition_sheets_round_robin(
    numbered_df: DataFrame, row_count: int, rows_per_sheet: int
) -> DataFrame:
    """Assign sheets to partitions round-robin. Hashing could give one task several full sheets."""
    parallelism = numbered_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(ceil(row_count / rows_per_sheet), parallelism),
        ceil(row_count / ROWS_PER_SHEET),
    )
    sheets_df = numbered_df.selectExpr(
        "*", f"(_position - 1) DIV {rows_per_sheet:d} AS _sheet"
    )
    partition_id = (sheets_df["_sheet"] % num_partitions).cast("int")
    return sheets_df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "_position"
    )


def _partition_by_sheet(
    df: DataFrame, keys: Sequence[str], offset_expr: str, rows_per_sheet: int
) -> DataFrame:
    """Repartition by sheet and sort by position. ``offset_expr`` is each row's 0-based offset."""
    sheets_df = df.selectExpr("*", f"({offset_expr}) DIV {rows_per_sheet:d} AS _sheet")
    return sheets_df.repartition(*keys, "_sheet").sortWithinPartitions("_position")


@dataclass(frozen=True)
class _Writer:
    """Writer for a single export. Creates its own ``staging`` folder for uncommitted files."""

    system: fs.FileSystem
    folder: str
    staging: str
    layout: Layout
    rows_per_sheet: int

    @classmethod
    def into(
        cls, df: DataFrame, folder: str, layout: Layout, rows_per_sheet: int
    ) -> _Writer:
        if not 0 < rows_per_sheet <= ROWS_PER_SHEET:
            raise ValueError(f"A sheet holds from 1 to {ROWS_PER_SHEET} rows")
        filesystem, fs_path = resolve_filesystem(df.sparkSession, folder)
        if list_folder(filesystem, fs_path):
            raise FileExistsError(f"{folder} is not empty")
        return cls(
            filesystem,
            fs_path,
            f"{fs_path}/_staging-{uuid.uuid4().hex}",
            layout,
            rows_per_sheet,
        )

    def write(self, df: DataFrame, stem: str, group: str) -> list[Workbook]:
        """Write rows already clustered by ``_sheet``, collecting only per-file metadata."""
        cell_exprs = ", ".join(
            _render_cell(index, field) for index, field in enumerate(self.layout)
        )
        rendered_df = df.selectExpr(
            f"{stem} AS stem",
            f"CAST({group} AS STRING) AS group",
            "_sheet",
            f"concat_ws('', {cell_exprs}) AS cells",
        )
        result_schema = (
            "staged string, file_name string, group string, row_count bigint"
        )
        self.system.create_dir(self.staging)
        try:
            files = rendered_df.mapInArrow(
                self._write_partition, result_schema
            ).collect()
            for file in files:
                self.system.move(file.staged, f"{self.folder}/{file.file_name}")
        finally:
            # An abandoned task attempt may still be writing to the staging folder.
            with suppress(OSError):
                self.system.delete_dir(self.staging)
        return sorted(
            Workbook(file.file_name, file.group, file.row_count) for file in files
        )

    def write_header_only(self) -> Workbook:
        name = _file_name("part", 0, 0)
        self._write_file(f"{self.folder}/{name}", iter(()))
        return Workbook(name, None, 0)

    def _write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for (stem, group, sheet_index), sheet_records in groupby(
            records, key=lambda record: record[:3]
        ):
            remaining_rows = (record[3] for record in sheet_records)
            for overflow_index, first_row in enumerate(remaining_rows):
                name = _file_name(stem, sheet_index, overflow_index)
                staged_path = f"{self.staging}/{task_context.taskAttemptId()}-{name}"
                row_count = self._write_file(
                    staged_path, self._one_sheet(chain([first_row], remaining_rows))
                )
                yield _build_result_batch(
                    staged=staged_path, file_name=name, group=group, row_count=row_count
                )

    def _one_sheet(self, rendered_rows: Iterator[str]) -> Iterator[str]:
        size_bytes = 0
        for row_count, cells_xml in enumerate(rendered_rows, 1):
            yield cells_xml
            size_bytes += len(cells_xml.encode())
            if row_count == self.rows_per_sheet or size_bytes >= _BYTES_PER_SHEET:
                return

    def _write_file(self, path: str, rendered_rows: Iterator[str]) -> int:
        header_xml = "".join(
            _cell_open_tag(index)
            + escape(header, {"\r": "&#13;"}).join(_TEXT_CELL_TAGS)
            for index, header in enumerate(self.layout.headers)
        )
        with self.system.open_output_stream(path) as stream:
            return write_workbook(stream, chain([header_xml], rendered_rows)) - 1


def _build_result_batch(**values: Any) -> pa.RecordBatch:
    types = {
        name: pa.int64() if name == "row_count" else pa.string() for name in values
    }
    return pa.RecordBatch.from_pylist([values], pa.schema(types))


def _file_name(stem: str, sheet_index: int, overflow_index: int) -> str:
    return f"{stem}-{sheet_index:06d}-{overflow_index:04d}.xlsx"


def _cell_open_tag(index: int) -> str:
    letters = ""
    while index >= 0:
        index, remainder = divmod(index, 26)
        letters = chr(ord("A") + remainder) + letters
        index = index - 1
    return f'<c r="{letters}{ROW_NUMBER_PLACEHOLDER}"'


def _render_cell(index: int, field: Field) -> str:
    """Build the SQL expression for a cell's XML. A null value yields null, omitting the cell."""
    column = quote(field.name)
    days = f"datediff(CAST({column} AS DATE), DATE'1899-12-30')"
    prefix, suffix = "><v>", "</v></c>"
    if field.type == "string":
        prefix, suffix = _TEXT_CELL_TAGS
        value = column
        for character, entity in (
            ("&", "&amp;"),
            ("<", "&lt;"),
            (">", "&gt;"),
            (r"\r", "&#13;"),
        ):
            value = f"replace({value}, '{character}', '{entity}')"
    elif field.type == "boolean":
        prefix = f' t="b"{prefix}'
        value = f"int({column})"
    elif field.type == "date":
        prefix, value = f' s="{DATE_STYLE}"{prefix}', days
    elif field.type == "timestamp_ntz":
        seconds = f"hour({column}) * 3600 + minute({column}) * 60 + second({column})"
        prefix = f' s="{TIMESTAMP_STYLE}"{prefix}'
        value = f"{days} + ({seconds}) / 86400"
    else:
        value = column
    return f"concat('{_cell_open_tag(index)}{prefix}', CAST({value} AS STRING), '{suffix}')"
