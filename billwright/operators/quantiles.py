"""Medians and quantiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from billwright.functions.money import AMOUNT_TYPE
from billwright.functions.quoting import quote
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.ordering import running_sum

# The size of the KLL sketch. Its rank error is about 0.04% at 99% confidence.
SKETCH_SIZE = 8192


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, size_col: str
) -> DataFrame:
    """Return the exact ``median`` per non-null key, using the lower middle value for even counts.

    ``size_col`` must hold the group's row count and is included in the result.
    """
    histogram = count_rows(df, [*keys, size_col, value_col], "_times")
    cumulative_counts = running_sum(histogram, keys, [value_col], "_times")
    upper_half = cumulative_counts.filter(f"2 * running_sum >= {quote(size_col)}")
    return aggregate(upper_half, [*keys, size_col], median=f"min({quote(value_col)})")


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], amount_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``row_count`` and the named approximate quantiles of the non-null amounts per key.

    The KLL sketch stores integer cents, so every estimate is an amount that occurs in the group.
    """
    sketches = aggregate(
        df.filter(f"{quote(amount_col)} IS NOT NULL"),
        keys,
        row_count="count(*)",
        _sketch=f"kll_sketch_agg_bigint(CAST({quote(amount_col)} * 100 AS BIGINT), {SKETCH_SIZE})",
    )

    def build_quantile_expr(rank: float) -> str:
        return f"CAST(kll_sketch_get_quantile_bigint(_sketch, {rank:f}D) * 0.01 AS {AMOUNT_TYPE})"

    quantile_exprs = (
        f"{build_quantile_expr(rank)} AS {quote(name)}"
        for name, rank in quantiles.items()
    )
    return sketches.selectExpr("* EXCEPT (_sketch)", *quantile_exprs)
