"""Aggregate each group into one row, concatenating its distinct text values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from billwright.functions.money import common_or_sum, sum_or_null
from billwright.functions.quoting import literal, quote, quote_all
from billwright.functions.text import VALUE_SEPARATOR, concat_distinct
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import split_hot_keys


def combine_groups(
    rows: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str],
    texts: Sequence[str],
    collapse_equal: bool = False,
    hot_keys_in: DataFrame | None = None,
    **measures: str,
) -> DataFrame:
    """Aggregate each group into one row, summing ``amounts`` and concatenating distinct ``texts``.

    With ``collapse_equal``, amounts that are all equal return their common value instead of the
    sum. ``measures`` are additional aggregates, placed before the others in the result.
    ``hot_keys_in`` is a DataFrame that is cheap to read and has some of the key columns, with the
    same distribution. Sorting and concatenation for its hot keys are spread across many tasks.
    """
    merge_amounts = common_or_sum if collapse_equal else sum_or_null
    agg_exprs = {**measures, **{name: merge_amounts(quote(name)) for name in amounts}}
    regular_rows, hot_rows = rows, None
    if texts and hot_keys_in is not None:
        available_keys = [key for key in keys if key in hot_keys_in.columns]
        regular_rows, hot_rows = split_hot_keys(rows, available_keys, hot_keys_in)
    concat_exprs = {name: concat_distinct(quote(name)) for name in texts}
    combined = aggregate(regular_rows, keys, **agg_exprs, **concat_exprs)
    if hot_rows is None:
        return combined
    return combined.unionByName(_aggregate_hot_keys(hot_rows, keys, agg_exprs, texts))


def _aggregate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    texts: Sequence[str],
) -> DataFrame:
    """Sort and concatenate texts per range partition, so the final task only merges partials."""
    keyed = rows.selectExpr("*", f"struct({quote_all(keys)}) AS _key")
    values = keyed.selectExpr(
        "_key", f"posexplode(array({quote_all(texts)})) AS (_cell, _value)"
    )
    partitioned = values.dropna().distinct().repartitionByRange(*values.columns)
    partials = aggregate(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice"),
        ["_key", "_cell", "_slice"],
        _piece=concat_distinct("_value"),
    )

    def merge_expr(col_index: int) -> str:
        ordered = f"sort_array(collect_list(struct(_slice, _piece)) FILTER (WHERE _cell = {col_index}))"
        concatenated = f"array_join({ordered}._piece, {literal(VALUE_SEPARATOR)})"
        return f"if(bool_or(_cell = {col_index}), {concatenated}, NULL)"

    merged_texts = aggregate(
        partials, ["_key"], **{name: merge_expr(i) for i, name in enumerate(texts)}
    )
    groups = aggregate(keyed, ["_key"], _rows="count(*)", **agg_exprs).join(
        merged_texts, "_key", "left"
    )
    return groups.selectExpr("_key.*", "* EXCEPT (_key, _rows)")
