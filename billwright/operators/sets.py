"""Key-level and row-level comparison of two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwright.functions.quoting import quote
from billwright.operators.aggregates import aggregate


def count_keys_by_side(
    left: DataFrame, right: DataFrame, key: str, **measures: str
) -> DataFrame:
    """Return ``left_rows`` and ``right_rows`` counts for each non-null key in either DataFrame.

    ``measures`` are additional aggregates over columns from either side. Aggregating the union
    avoids a join and lets duplicate keys be partially aggregated before the shuffle.
    """
    return _count_by_side(left, right, [key], **measures).filter(
        f"{quote(key)} IS NOT NULL"
    )


def compare_sets(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with distinct and unmatched key counts per side, and whether the sets match.

    One key set is a subset of the other when its ``_only`` count is 0.
    """
    return count_keys_by_side(left, right, key).selectExpr(
        "count_if(left_rows > 0) AS left_count",
        "count_if(right_rows > 0) AS right_count",
        "count_if(right_rows = 0) AS left_only",
        "count_if(left_rows = 0) AS right_only",
        "count_if(left_rows = 0 OR right_rows = 0) = 0 AS sets_match",
    )


def compare_rows(
    left: DataFrame, right: DataFrame, **count_predicates: str
) -> DataFrame:
    """Return one row with total and unmatched row counts per side, including duplicates.

    Each entry in ``count_predicates`` adds a count of the right-side rows that satisfy it.
    """
    row_counts = _count_by_side(left, right, left.columns)
    count_exprs = {
        "left_count": "left_rows",
        "right_count": "right_rows",
        "left_only": "greatest(left_rows - right_rows, 0)",
        "right_only": "greatest(right_rows - left_rows, 0)",
        **{
            name: f"if({predicate}, right_rows, 0)"
            for name, predicate in count_predicates.items()
        },
    }
    return row_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    )


def _count_by_side(
    left: DataFrame, right: DataFrame, keys: list[str], **measures: str
) -> DataFrame:
    combined = left.selectExpr("*", "true AS _left").unionByName(
        right.selectExpr("*", "false AS _left"), allowMissingColumns=True
    )
    return aggregate(
        combined,
        keys,
        left_rows="count_if(_left)",
        right_rows="count_if(NOT _left)",
        **measures,
    )
