"""Operators for splitting and filtering rows, and for reporting row counts per filter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from billwright.functions.quoting import literal


def split(df: DataFrame, condition: str) -> tuple[DataFrame, DataFrame]:
    """Return the matching and non-matching rows. A null condition counts as non-matching."""
    return df.filter(condition), df.filter(f"({condition}) IS NOT TRUE")


def apply_filters(df: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Return the rows that pass all of the named filters."""
    return df.filter(" AND ".join(f"({condition})" for condition in filters.values()))


def first_failure_expr(filters: Mapping[str, str]) -> str:
    """Build a SQL expression for the name of the first filter a row fails, or null if all pass."""
    cases = (
        f"WHEN ({condition}) IS NOT TRUE THEN {literal(name)}"
        for name, condition in filters.items()
    )
    return f"CASE {' '.join(cases)} END"


def build_filter_funnel(
    df: DataFrame, filters: Mapping[str, str], weight: str = "1", start: int = 1
) -> DataFrame:
    """Count the input, kept and dropped rows for each successive filter in a single pass.

    Each row counts as ``weight`` rows, and the steps are numbered from ``start``.
    """
    count_exprs = [f"coalesce(sum({weight}), 0) AS kept_0"]
    steps, cumulative_condition = [], "true"
    for index, (name, condition) in enumerate(filters.items()):
        cumulative_condition += f" AND ({condition})"
        before = f"kept_{index}"
        after = f"kept_{index + 1}"
        count_exprs.append(
            f"coalesce(sum(if({cumulative_condition}, {weight}, 0)), 0) AS {after}"
        )
        steps.append(
            f"{start + index}, {literal(name)}, {before}, {after}, {before} - {after}"
        )
    return df.selectExpr(*count_exprs).selectExpr(
        f"stack({len(steps)}, {', '.join(steps)})"
        " AS (step_no, step, rows_in, rows_kept, rows_dropped)"
    )
