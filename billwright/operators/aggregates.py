"""Aggregation and deduplication operators. All of them partially aggregate before any shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from billwright.functions.quoting import quote, quote_all


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute one column per named aggregate expression."""
    columns = (expr(f"{sql} AS {quote(name)}") for name, sql in measures.items())
    return rows.groupBy(*map(quote, keys)).agg(*columns)


def count_rows(
    rows: DataFrame, keys: Sequence[str], output_col: str = "row_count"
) -> DataFrame:
    """Count the rows per key."""
    return aggregate(rows, keys, **{output_col: "count(*)"})


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the ``order_by`` expressions with nulls first."""
    return _select_row_per_key(rows, keys, order_by, "min")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by the ``order_by`` expressions with nulls first."""
    return _select_row_per_key(rows, keys, order_by, "max")


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    sort_key = f"struct({', '.join(order_by)})"
    if sorted(order_by) == sorted(value_cols):
        # The sort key already contains every value column, so avoid shuffling them twice.
        row_expr = f"{agg_func}({sort_key})"
    else:
        row_expr = f"{agg_func}_by(struct({quote_all(value_cols)}), {sort_key})"
    value_exprs = (f"_row.{quote(name)}" for name in value_cols)
    return aggregate(rows, keys, _row=row_expr).selectExpr(
        *map(quote, keys), *value_exprs
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch without a shuffle. Duplicates across batches remain.

    Unlike a batch job, a streaming query does not partially aggregate before deduplicating, so it
    would otherwise send all duplicates of a row to one task.
    """
    return rows.mapInArrow(_distinct_within_batches, rows.schema.toNullable())


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
