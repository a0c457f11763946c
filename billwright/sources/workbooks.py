"""Read multiple workbooks into one DataFrame on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from tempfile import SpooledTemporaryFile
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from billwright.extras import arrays_to_extras
from billwright.functions.quoting import quote
from billwright.functions.text import parse_whole_number
from billwright.layout import Field, Layout
from billwright.sources.folders import spread
from billwright.sources.xlsx import iter_first_sheet_rows
from billwright.storage.scratch import checkpoint

# Excel serial dates count days from this epoch. The bounds cover the years 1 to 9999.
_EXCEL_EPOCH = "DATE'1899-12-30'"
_FIRST_DAY, _LAST_DAY = -693_593, 2_958_465

_ROWS_PER_BATCH = 10_000
_CHARACTERS_PER_BATCH = 1 << 23

# Rows are buffered until the whole file parses successfully, spilling to local disk past this size.
_MAX_BUFFERED_BYTES = 1 << 23

_SCAN_DDL = (
    "file_path string, modified_at timestamp_ntz, error string, row_count bigint,"
    " src_row bigint, texts array<string>, is_number array<boolean>, others map<string, string>"
)
_SCAN_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "error": pa.string(),
        "row_count": pa.int64(),
        "src_row": pa.int64(),
        "texts": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
        "others": pa.map_(pa.string(), pa.string()),
    }
)


@dataclass(frozen=True)
class SheetSpec:
    """Options for reading a table from the first sheet of a workbook.

    Attributes:
        layout: Columns to read, matched by exact header in any order. Missing columns are null.
        header_row: The 1-based row number of the header.
        skip_rows: Number of non-data rows to skip directly below the header.
        required: Required headers. A file missing any of them is rejected.
        numbers_in_text: Whether text cells may be parsed into numeric columns.
        extras_from: If set, cells from all non-required columns are added as extras tagged
            with this origin.
    """

    layout: Layout
    header_row: int = 1
    skip_rows: int = 0
    required: Sequence[str] = ()
    numbers_in_text: bool = False
    extras_from: str | None = None


@dataclass(frozen=True)
class WorkbookScan:
    """The data rows and per-file load status from scanning a set of workbooks."""

    decoded: DataFrame
    spec: SheetSpec

    def stored(self) -> WorkbookScan:
        """Return a checkpointed scan, so the files are decoded once instead of on every action."""
        return replace(self, decoded=checkpoint(self.decoded))

    @property
    def rows(self) -> DataFrame:
        """Data rows with ``src_file``, ``modified_at`` and ``src_row`` (offset from the header)."""
        column_exprs = [
            self._typed_cell(index, field)
            for index, field in enumerate(self.spec.layout)
        ]
        if origin := self.spec.extras_from:
            column_exprs.append(
                f"{arrays_to_extras(origin, 'map_keys(others)', 'map_values(others)')} AS extras"
            )
        return self.decoded.filter("src_row IS NOT NULL").selectExpr(
            "file_path AS src_file", "src_row", "modified_at", *column_exprs
        )

    @property
    def files(self) -> DataFrame:
        """One row per file, with a ``loaded`` flag and either a ``row_count`` or an ``error``."""
        return self.decoded.filter("src_row IS NULL").selectExpr(
            "file_path", "error IS NULL AS loaded", "row_count", "error"
        )

    def _typed_cell(self, index: int, field: Field) -> str:
        text = f"texts[{index}]"
        number = (
            text
            if self.spec.numbers_in_text
            else f"if(is_number[{index}], {text}, NULL)"
        )
        days = f"try_cast({number} AS DOUBLE)"
        days = f"if({days} >= {_FIRST_DAY} AND {days} < {_LAST_DAY + 1}, {days}, NULL)"
        seconds = f"round(({days} - floor({days})) * 86400)"
        exprs_by_type = {
            "string": text,
            "boolean": f"try_cast({text} AS BOOLEAN)",
            "bigint": parse_whole_number(number),
            "date": f"date_add({_EXCEL_EPOCH}, int(floor({days})))",
            "timestamp_ntz": f"CAST({_EXCEL_EPOCH} AS TIMESTAMP_NTZ)"
            f" + make_dt_interval(int(floor({days})), 0, 0, {seconds})",
        }
        value = exprs_by_type.get(field.type, f"try_cast({number} AS {field.type})")
        return f"{value} AS {quote(field.name)}"


def scan_workbooks(files_df: DataFrame, spec: SheetSpec) -> WorkbookScan:
    """Read workbooks given as rows of ``file_path``, ``modified_at`` and ``file_bytes``.

    A file that cannot be fully parsed produces an error and no data rows, without failing the scan.
    """
    contents_df = spread(files_df).select("file_path", "modified_at", "file_bytes")
    return WorkbookScan(
        contents_df.mapInArrow(partial(_decode_batches, spec), _SCAN_DDL), spec
    )


def scan_cells(files_df: DataFrame) -> DataFrame:
    """Return ``row``, ``position`` and ``text`` per cell of valid workbooks, up to header width."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            content.as_py() for batch in batches for content in batch["file_bytes"]
        ):
            rows, positions = iter_first_sheet_rows(content), None
            while chunk := dict(islice(rows, _ROWS_PER_BATCH)):
                positions = positions or range(1, max(chunk[1]) + 1)
                texts = [
                    [cell and cell.text for cell in map(row.get, positions)]
                    for row in chunk.values()
                ]
                yield pa.record_batch({"row": list(chunk), "texts": texts})

    rows_df = files_df.select("file_bytes").mapInArrow(
        decode_partition, "row bigint, texts array<string>"
    )
    # Each workbook is decoded in one task. Rebalancing by row number distributes it without a sort.
    cells_df = rows_df.hint("rebalance", "row").selectExpr("row", "posexplode(texts)")
    return cells_df.selectExpr("row", "pos + 1 AS position", "col AS text")


def _decode_batches(
    spec: SheetSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    pending_batches, row_count, size_bytes = [], 0, 0
    for decoded_batch in (
        batch for file in files for batch in _decode_file(spec, **file)
    ):
        pending_batches.append(decoded_batch)
        row_count = row_count + len(decoded_batch)
        size_bytes = size_bytes + decoded_batch.get_total_buffer_size()
        if row_count >= _ROWS_PER_BATCH or size_bytes >= _CHARACTERS_PER_BATCH:
            yield from pa.Table.from_batches(
                pending_batches
            ).combine_chunks().to_batches()
            pending_batches, row_count, size_bytes = [], 0, 0
    yield from pa.Table.from_batches(
        pending_batches, _SCAN_SCHEMA
    ).combine_chunks().to_batches()


def _decode_file(
    spec: SheetSpec, file_bytes: bytes, **file: Any
) -> Iterator[pa.RecordBatch]:
    """Yield the file's status record, followed by batches of its data rows."""

    def to_record_batch(records: list[dict[str, Any]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [record | file for record in records], _SCAN_SCHEMA
        )

    file_status: dict[str, Any] = {"row_count": 0}

    def iter_rows_until_error() -> Iterator[dict[str, Any]]:
        try:
            for row in _iter_data_rows(spec, file_bytes):
                file_status["row_count"] += 1
                yield row
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt files can raise errors from the ZIP reader, decompressor, XML parser and more.
            file_status.update(row_count=None, error=f"{type(error).__name__}: {error}")

    with SpooledTemporaryFile(_MAX_BUFFERED_BYTES) as buffer:
        with pa.ipc.new_stream(pa.PythonFile(buffer, "w"), _SCAN_SCHEMA) as writer:
            for rows in _batch_rows(iter_rows_until_error()):
                writer.write_batch(to_record_batch(rows))
        yield to_record_batch([file_status])
        if file_status["row_count"]:
            buffer.seek(0)
            yield from pa.ipc.open_stream(pa.PythonFile(buffer, "r"))


def _batch_rows(rows: Iterable[dict[str, Any]]) -> Iterator[list[dict[str, Any]]]:
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += sum(map(len, filter(None, row["texts"])))
        char_count += sum(len(text) for _, text in row.get("others", ()))
        if len(batch) >= _ROWS_PER_BATCH or char_count >= _CHARACTERS_PER_BATCH:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def _iter_data_rows(spec: SheetSpec, content: bytes) -> Iterator[dict[str, Any]]:
    headers = spec.layout.headers
    column_by_header: dict[str, int] = {}
    for row_number, cells in iter_first_sheet_rows(content):
        if row_number == spec.header_row:
            column_by_header = {
                cell.text: column for column, cell in reversed(cells.items())
            }
        elif row_number > spec.header_row + spec.skip_rows:
            selected_cells = [
                cells.get(column_by_header.get(header)) for header in headers
            ]
            row = {
                "src_row": row_number - spec.header_row,
                "texts": [cell and cell.text for cell in selected_cells],
                "is_number": [cell and cell.is_number for cell in selected_cells],
            }
            if spec.extras_from:
                row["others"] = [
                    (header, cells[column].text)
                    for header, column in column_by_header.items()
                    if column in cells and header not in spec.required
                ]
            yield row
    missing_headers = [
        header for header in spec.required if header not in column_by_header
    ]
    if missing_headers:
        raise LookupError(
            f"row {spec.header_row} lacks {', '.join(map(repr, missing_headers))}"
        )
