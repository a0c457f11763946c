"""Scalable row numbering and running aggregates.

A plain window sorts a whole group, or the whole table, in one task. These operators
range-partition the rows, compute results within each partition, and then apply an offset from the
preceding partitions. The offsets take one row per partition regardless of input size, so they can
be broadcast. The partitioned rows are checkpointed because range boundaries are sampled and would
differ on recomputation. The ``_slice`` column holds the partition ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lag, row_number

from billwright.functions.quoting import quote, quote_all
from billwright.operators.aggregates import aggregate
from billwright.storage.scratch import checkpoint

_PRECEDING_SLICES_WINDOW = (
    "ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given sort order."""
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    # These IDs are consecutive within a partition.
    partitioned = checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_stats = aggregate(
        partitioned, ["_slice"], _rows="count(*)", _first="min(_id)"
    ).coalesce(1)
    offsets = partition_stats.selectExpr(
        "_slice", f"{_preceding_slices_sum('_rows')} - _first + 1 AS _offset"
    )
    return partitioned.join(broadcast(offsets), "_slice").selectExpr(
        "* EXCEPT (_slice, _id, _offset)", f"_id + _offset AS {quote(output_col)}"
    )


def detect_value_changes(
    df: DataFrame, column: str, then_by: SortOrder = ()
) -> DataFrame:
    """Detect changes in a non-null ``column``, ordering rows by that column and ``then_by``.

    Adds ``position`` (starting at 1), ``previous_value`` (the preceding row's value) and
    ``sequence_number`` (starting at 1 and incremented at each change).
    """
    quoted_col = quote(column)
    order_by = [quoted_col, *then_by]
    partition_window = Window.partitionBy("_slice").orderBy(*order_by)
    partitioned = checkpoint(
        _range_partition(df, order_by)
        .withColumns(
            {
                "_row": row_number().over(partition_window),
                "_previous": lag(quoted_col).over(partition_window),
            }
        )
        .withColumn(
            "_changes",
            expr(f"count_if({quoted_col} != _previous)").over(
                partition_window.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
        )
    )
    partition_stats = aggregate(
        partitioned,
        ["_slice"],
        _rows="count(*)",
        _changes="max(_changes)",
        _first=f"min({quoted_col})",
        _last=f"max({quoted_col})",
    ).coalesce(1)
    partition_stats = partition_stats.selectExpr(
        "*", "lag(_last) OVER (ORDER BY _slice) AS _entered_with"
    )
    boundary_changes = (
        "count_if(_first IS DISTINCT FROM _entered_with) OVER (ORDER BY _slice)"
    )
    offsets = partition_stats.selectExpr(
        "_slice",
        "_entered_with",
        f"{_preceding_slices_sum('_rows')} AS _rows_before",
        f"{_preceding_slices_sum('_changes')} + {boundary_changes} AS _changes_before",
    )
    return partitioned.join(broadcast(offsets), "_slice").selectExpr(
        *map(quote, df.columns),
        "_rows_before + _row AS position",
        "coalesce(_previous, _entered_with) AS previous_value",
        "_changes_before + _changes AS sequence_number",
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ``running_sum`` of a non-null column and ``running_peak``, the sum's running maximum.

    Keys must not be null. Rows tied on ``order_by`` get the same results and land in the same
    partition, so pre-aggregate large ties to one row.
    """
    partition_window = _within_slice_window(keys, order_by)
    partitioned = checkpoint(
        _range_partition(df, [*keys, *order_by])
        .selectExpr("*", f"sum({quote(value_col)}) {partition_window} AS _sum")
        .selectExpr("*", f"max(_sum) {partition_window} AS _peak")
    )
    preceding_window = _preceding_slices_window(keys)
    carryover = (
        aggregate(
            partitioned,
            ["_slice", *keys],
            _sum=f"sum({quote(value_col)})",
            _peak="max(_peak)",
        )
        .selectExpr("*", f"sum(_sum) {preceding_window} AS _carry")
        .selectExpr(
            "* EXCEPT (_sum, _peak)",
            f"max(coalesce(_carry, 0) + _peak) {preceding_window} AS _top",
        )
    )
    return _join_carryover(partitioned, carryover, keys).selectExpr(
        *map(quote, df.columns),
        "coalesce(_carry, 0) + _sum AS running_sum",
        "greatest(_top, coalesce(_carry, 0) + _peak) AS running_peak",
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running maximum, ignoring nulls. See :func:`running_sum` for key and tie handling."""
    partitioned = checkpoint(
        _range_partition(df, [*keys, *order_by]).selectExpr(
            "*",
            f"max({quote(value_col)}) {_within_slice_window(keys, order_by)} AS _max",
        )
    )
    carryover = aggregate(partitioned, ["_slice", *keys], _max="max(_max)").selectExpr(
        "* EXCEPT (_max)", f"max(_max) {_preceding_slices_window(keys)} AS _carry"
    )
    return _join_carryover(partitioned, carryover, keys).selectExpr(
        *map(quote, df.columns), f"greatest(_carry, _max) AS {quote(output_col)}"
    )


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with their ``position``.

    Each task emits only its local top rows, so no group is shuffled in full.
    """
    candidates = df if per else df.orderBy(*order_by).limit(n)
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn("position", position).filter(f"position <= {n:d}")


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )


def _preceding_slices_sum(column: str) -> str:
    return f"coalesce(sum({column}) OVER ({_PRECEDING_SLICES_WINDOW}), 0)"


def _within_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY _slice, {quote_all(keys)} ORDER BY {quote_all(order_by)})"
    )


def _preceding_slices_window(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {quote_all(keys)} {_PRECEDING_SLICES_WINDOW})"


def _join_carryover(
    partitioned: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Only a partition's first group can start in an earlier partition, so the broadcast has at
    # most one row per partition.
    spanning_groups = carryover.filter("_carry IS NOT NULL")
    return partitioned.join(broadcast(spanning_groups), ["_slice", *keys], "left")
