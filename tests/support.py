"""Test helpers for comparing results and inspecting query plans."""

import csv
import io
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billwright import schemas
from billwright.plain_sql import build_sql_statement
from billwright.sources.inputs import LAYOUTS
from billwright.sources.xlsx import iter_first_sheet_rows


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows):
    """Convert a DataFrame or list to a row multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(tables_dir):
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in LAYOUTS:
        connection.read_parquet(str(Path(tables_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def run_reference_sql(tables_dir, name):
    """Run the named reference SQL statement in DuckDB and return its rows as a multiset."""
    return to_multiset(
        connect_duckdb(tables_dir).sql(build_sql_statement(name)).fetchall()
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_workbook_rows(directory):
    """Return the header and rows of a directory's workbooks, with cell text keyed by header."""
    header, rows = None, []
    for path in sorted(Path(directory).glob("*.xlsx")):
        (_, header), *data = iter_first_sheet_rows(path.read_bytes())
        rows += [
            {header[column].text: cell.text for column, cell in row.items()}
            for _, row in data
        ]
    return [cell.text for cell in header.values()], rows


def get_file_mtimes(directory):
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_raw_csv_rows(tables_dir):
    """Yield well-formed records from the raw invoice CSV files, parsed with Python's csv module."""
    required_headers = set(schemas.INVOICE.headers)
    for file in pq.read_table(f"{tables_dir}/invoice_files.parquet").to_pylist():
        text = file["file_text"].removeprefix("\N{BYTE ORDER MARK}")
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        for record in records:
            if len(record) == len(header) and required_headers <= set(header):
                row = {
                    name: record[header.index(title)]
                    for name, _, title in schemas.INVOICE
                }
                if row["internal_id"].isascii() and row["internal_id"].isdigit():
                    yield row | {
                        "internal_id": int(row["internal_id"]),
                        "exported_at": file["modified_at"],
                        "others": [
                            cell
                            for cell in zip(header, record)
                            if cell[0] not in required_headers
                        ],
                    }
