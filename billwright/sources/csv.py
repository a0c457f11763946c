"""CSV readers: Spark's reader for a shared header, and per-file parsing for differing headers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from billwright.extras import arrays_to_extras, columns_to_extras
from billwright.functions.quoting import literal, quote
from billwright.layout import Layout
from billwright.operators.columns import project_to_layout
from billwright.schemas import BROKEN_RECORD, EXTRAS
from billwright.sources.folders import spread

# A value that never occurs in the data. Using it as nullValue distinguishes "" from a missing cell.
_MISSING_CELL_SENTINEL = "\ufffe"
_CORRUPT_RECORD_COLUMN = "_broken_record"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = literal(
    rf'(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
)
_FIELD_PATTERN = literal(rf",({_QUOTED_FIELD_PATTERN}(?![^,])|[^,]*+)")


def read_csv(
    spark: SparkSession,
    path: str,
    layout: Layout,
    multiline: bool = True,
    optional_headers: Collection[str] = (),
    extras_from: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header, matching the layout's columns by header name.

    Pass ``multiline=False`` when no field contains a line break, so Spark can split large files.
    Columns in ``optional_headers`` may be missing and are then null. If ``extras_from`` is set,
    optional and undeclared columns are added as extras tagged with that origin.

    A record whose field count differs from the header's is malformed, and none of its values can
    be trusted. If the layout has a ``broken_record`` column, it receives the raw text and all other
    columns are null. Otherwise a malformed record fails the read.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        nullValue=_MISSING_CELL_SENTINEL,
    )
    file_schema = reader.csv(path).schema
    headers = list(file_schema.names)
    layout.require(
        layout.without(BROKEN_RECORD.name).headers, [*headers, *optional_headers]
    )
    column_exprs = {
        name: quote(header) for name, _, header in layout if header in headers
    }
    # Disable column pruning: the parser only checks the field count when it reads all columns.
    reader = reader.options(
        columnPruning=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        mode="FAILFAST",
    )
    if BROKEN_RECORD.name in layout.names:
        reader = reader.option("mode", "PERMISSIVE")
        file_schema = file_schema.add(_CORRUPT_RECORD_COLUMN, "string")
        column_exprs = {
            name: f"if({_CORRUPT_RECORD_COLUMN} IS NULL, {expr}, NULL)"
            for name, expr in column_exprs.items()
        }
        column_exprs[BROKEN_RECORD.name] = (
            rf"trim(BOTH '\r\n' FROM {_CORRUPT_RECORD_COLUMN})"
        )
    if extras_from:
        extra_headers = (
            header
            for header in headers
            if header in optional_headers or header not in layout.headers
        )
        column_exprs[EXTRAS.name] = columns_to_extras(extras_from, extra_headers)
        layout = Layout(layout.name, [*layout, EXTRAS])
    return project_to_layout(reader.schema(file_schema).csv(path), layout, column_exprs)


@dataclass(frozen=True)
class CsvScan:
    """The result of scanning a set of CSV files.

    Attributes:
        files: One row per file, with a ``loaded`` flag and an ``error`` if it was rejected.
        records: Records from the loaded files: ``src_file``, ``modified_at``, ``src_row``, the
            raw ``record``, a ``fits_header`` flag, and the layout's columns as strings.
    """

    files: DataFrame
    records: DataFrame


def scan_csv_files(
    files_df: DataFrame, layout: Layout, extras_from: str | None = None
) -> CsvScan:
    """Parse CSV files given as rows of ``file_path``, ``modified_at`` and ``file_text``.

    Unlike Spark's reader, which assumes a shared header, this resolves column positions per file
    and rejects files that are missing a layout column. If ``extras_from`` is set, undeclared
    fields are added as extras tagged with that origin.
    """
    required_headers = f"array({', '.join(map(literal, layout.headers))})"
    raw_header = _split_fields_expr(f"regexp_extract(text, {_RECORD_PATTERN}, 0)")
    with_header_df = (
        spread(files_df)
        .selectExpr(
            "file_path",
            "modified_at",
            "if(startswith(file_text, '\ufeff'), substring(file_text, 2), file_text) AS text",
        )
        .selectExpr(
            "*", f"transform({raw_header}, field -> {_unquote_expr('field')}) AS header"
        )
        .selectExpr(
            "*",
            f"array_except({required_headers}, header) AS absent",
            f"transform({required_headers}, name -> int(array_position(header, name)) - 1) AS places",
            "size(header) AS width",
        )
    )
    file_status_df = with_header_df.selectExpr(
        "file_path",
        "size(absent) = 0 AS loaded",
        "if(size(absent) = 0, NULL, 'The header lacks ' || array_join(absent, ', ')) AS error",
    )
    extra_headers = f"transform(header, name -> if(array_contains({required_headers}, name), NULL, name))"
    # Rebalance so that a large file's records are not all parsed in a single task.
    records_df = (
        with_header_df.filter("size(absent) = 0")
        .selectExpr(
            "file_path AS src_file",
            "modified_at",
            "places",
            "width",
            f"{extra_headers if extras_from else 'NULL'} AS others",
            f"posexplode(regexp_extract_all(text, {_RECORD_PATTERN}, 0)) AS (src_row, record)",
        )
        .filter("src_row > 0")
        .hint("rebalance", "src_file", "src_row")
    )
    selected_values = (
        f"transform(places, place -> {_unquote_expr('get(fields, place)')})"
    )
    all_values = f"transform(fields, field -> {_unquote_expr('field')})"
    extras_exprs = (
        [f"{arrays_to_extras(extras_from, 'others', all_values)} AS extras"]
        if extras_from
        else []
    )
    parsed_df = records_df.selectExpr(
        "*", f"{_split_fields_expr('record')} AS fields"
    ).selectExpr(
        "* EXCEPT (places, width, others, fields)",
        *extras_exprs,
        "size(fields) = width AS fits_header",
        f"{selected_values} AS cells",
    )
    column_exprs = (
        f"cells[{index}] AS {quote(name)}" for index, name in enumerate(layout.names)
    )
    return CsvScan(
        file_status_df, parsed_df.selectExpr("* EXCEPT (cells)", *column_exprs)
    )


def _split_fields_expr(record: str) -> str:
    return f"regexp_extract_all(',' || {record}, {_FIELD_PATTERN}, 1)"


def _unquote_expr(field: str) -> str:
    unquoted = f"substring({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({unquoted}, '""', '"'), {field})"""
