"""Fuzzy matching of codes within edit distance 1, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join

_POSITIONS = "filter(sequence(0, length(code)), i -> i > 0)"
_DELETE_CHAR_EXPR = "overlay(code PLACING '' FROM i FOR 1)"

# Edit types relating a known code to the query code. A substitution is encoded as its 1-based
# position.
_EQUAL = 0
_KNOWN_IS_SHORTER = -1
_KNOWN_IS_LONGER = -2


def fuzzy_match_codes(
    queries: DataFrame, known: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Match each ``code`` in ``queries`` to the ``known`` codes within edit distance 1.

    ``known`` has ``code`` and ``label`` columns, and only rows that agree on the ``within``
    columns are compared. Returns one row per distinct matched code, with the minimum ``distance``,
    the ``candidate_count`` of known rows at that distance and their minimum ``label``.

    Two different codes one edit apart share exactly one signature. Known codes are aggregated by
    signature first, so the join does not fan out when many codes share a signature.
    """
    join_keys = [*within, "edit", "rest"]
    index = aggregate(
        _explode_signatures(known, as_is=_KNOWN_IS_SHORTER, shortened=_KNOWN_IS_LONGER),
        join_keys,
        matches="count(*)",
        label="min(label)",
    )
    codes = queries.select(*within, "code").distinct()
    probes = _explode_signatures(
        codes, as_is=_KNOWN_IS_LONGER, shortened=_KNOWN_IS_SHORTER
    )
    is_exact = f"edit = {_EQUAL}"
    return aggregate(
        lookup_join(probes, index, join_keys, "inner"),
        codes.columns,
        distance=f"min(if({is_exact}, 0, 1))",
        candidate_count=f"coalesce(sum(if({is_exact}, matches, NULL)), sum(matches))",
        label=f"coalesce(min(if({is_exact}, label, NULL)), min(label))",
    )


def _explode_signatures(codes: DataFrame, as_is: int, shortened: int) -> DataFrame:
    def signature_expr(edit_type: int | str, code_expr: str) -> str:
        return f"named_struct('edit', {edit_type}, 'rest', {code_expr})"

    deletion_variants = (
        f"array_distinct(transform({_POSITIONS}, i -> {_DELETE_CHAR_EXPR}))"
    )
    return codes.selectExpr(
        "*",
        f"""inline(concat(
            array({signature_expr(_EQUAL, "code")}, {signature_expr(as_is, "code")}),
            transform({deletion_variants}, shorter -> {signature_expr(shortened, "shorter")}),
            transform({_POSITIONS}, i -> {signature_expr("i", _DELETE_CHAR_EXPR)})
        ))""",
    )
