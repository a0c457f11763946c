"""Operators for renaming, dropping and projecting DataFrame columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from billwright.errors import SchemaError
from billwright.functions.quoting import quote, quote_all
from billwright.layout import Layout


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, raising ``SchemaError`` if the resulting names collide."""
    _require_columns(rows, new_names)
    names = [new_names.get(name, name) for name in rows.columns]
    # Spark resolves column names case-insensitively.
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise SchemaError(
            f"Several columns would be named {', '.join(map(repr, duplicates))}"
        )
    return rows.toDF(*names)


def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    """Add ``prefix`` to every column name, e.g. to avoid ambiguous columns in a join."""
    return rename_columns(rows, {name: prefix + name for name in rows.columns})


def strip_column_suffixes(rows: DataFrame) -> DataFrame:
    """Truncate each column name at its last underscore, if it has one."""
    return rename_columns(
        rows, {name: name.rpartition("_")[0] or name for name in rows.columns}
    )


def drop_columns(
    rows: DataFrame, names: Collection[str], absent_ok: bool = False
) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise on missing ones unless ``absent_ok``."""
    if not absent_ok:
        _require_columns(rows, names)
    return rows.selectExpr(*(quote(name) for name in rows.columns if name not in names))


def project_to_layout(
    rows: DataFrame, layout: Layout, expressions: Mapping[str, str]
) -> DataFrame:
    """Select and cast ``expressions`` to match ``layout``, filling unmapped columns with null."""
    layout.require(expressions, layout.names)
    return rows.selectExpr(
        *(
            f"CAST({expressions.get(name, 'NULL')} AS {data_type}) AS {quote(name)}"
            for name, data_type, _ in layout
        )
    )


def nullify_zeros(rows: DataFrame) -> DataFrame:
    """Replace zeros with null in all numeric columns."""
    numeric_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    }
    return rows.selectExpr(
        *(
            (
                f"nullif({quote(name)}, 0) AS {quote(name)}"
                if name in numeric_cols
                else quote(name)
            )
            for name in rows.columns
        )
    )


def add_columns_with_pushdown_barrier(
    rows: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns and prevent downstream filters from re-evaluating them.

    Catalyst pushes a filter below a projection by copying the projection's expressions into it.
    It does not push one below a generator, so the new columns pass through a one-row ``inline``.
    Filters on the other columns are still pushed down to the scan.
    """
    computed = rows.selectExpr(
        "*", *(f"{sql} AS {quote(name)}" for name, sql in expressions.items())
    )
    added_cols = quote_all(expressions)
    return computed.selectExpr(
        f"* EXCEPT ({added_cols})", f"inline(array(struct({added_cols})))"
    )


def _require_columns(rows: DataFrame, names: Collection[str]) -> None:
    missing = sorted(set(names) - set(rows.columns))
    if missing:
        raise SchemaError(
            f"The table lacks the column(s) {', '.join(map(repr, missing))}"
        )
