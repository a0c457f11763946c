"""Parse raw export rows into typed invoices and quarantine malformed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from billwright.errors import MalformedInvoiceError
from billwright.functions.dates import truncate_to_month, parse_timestamp
from billwright.functions.money import AMOUNT_TYPE, is_money, parse_money
from billwright.functions.quoting import quote, quote_all
from billwright.functions.text import (
    is_present,
    matching_labels,
    missing_to_null,
    parse_id,
)
from billwright.operators.columns import add_columns_with_pushdown_barrier
from billwright.schemas import BROKEN_RECORD, INVOICE

_PARSERS: dict[str, Callable[[str], str]] = {
    "bigint": parse_id,
    "timestamp_ntz": parse_timestamp,
    AMOUNT_TYPE: parse_money,
}
_VALIDATION_PARSERS = _PARSERS | {
    AMOUNT_TYPE: lambda expr: f"if({is_money(expr)}, true, NULL)"
}


class ParsedInvoices:
    """Invoice rows with their dates, amounts and string IDs parsed once.

    A missing date or amount is valid and becomes null. A row is malformed if it has an unparseable
    value or a ``broken_record``. Other columns outside the invoice schema pass through. With
    ``amounts=False``, amounts are only validated, which is cheaper than parsing them, and are
    dropped from the typed rows.

    Attributes:
        screened: All rows, typed, with a ``well_formed`` flag. Malformed rows also have a ``raw``
            struct containing the original values and the list of ``malformed_columns``.
    """

    def __init__(self, raw_df: DataFrame, amounts: bool = True):
        raw_types = dict(raw_df.dtypes)
        broken_record_expr = (
            BROKEN_RECORD.name
            if raw_types.pop(BROKEN_RECORD.name, None)
            else "string(NULL)"
        )
        parsers_by_type = _PARSERS if amounts else _VALIDATION_PARSERS
        parsers = {
            name: parsers_by_type[dtype]
            for name, dtype, _ in INVOICE
            if raw_types[name] != dtype
        }
        typed_exprs = {
            name: missing_to_null(name)
            for name, dtype, _ in INVOICE
            if dtype == "string"
        }
        typed_exprs |= {name: f"_{name}" for name in parsers}
        error_predicates = {
            name: f"({broken_record_expr} IS NULL AND {_is_malformed(name)})"
            for name in parsers
        }
        error_predicates[BROKEN_RECORD.name] = f"{broken_record_expr} IS NOT NULL"
        has_error = " OR ".join(error_predicates.values())
        raw_fields = (
            f"{quote_all(raw_types)}, {broken_record_expr} AS {BROKEN_RECORD.name},"
            f" {matching_labels(error_predicates)} AS malformed_columns"
        )

        parsed_df = add_columns_with_pushdown_barrier(
            raw_df, {typed_exprs[name]: parse(name) for name, parse in parsers.items()}
        )
        self._parsed_columns = list(error_predicates)
        self.screened = parsed_df.selectExpr(
            *(
                f"{typed_exprs.get(name, quote(name))} AS {quote(name)}"
                for name in raw_types
            ),
            f"NOT ({has_error}) AS well_formed",
            f"if({has_error}, struct({raw_fields}), NULL) AS raw",
        ).drop(
            *(
                name
                for name, dtype, _ in INVOICE
                if dtype == AMOUNT_TYPE and not amounts
            )
        )

    @property
    def typed(self) -> DataFrame:
        """The well-formed rows with typed columns."""
        return self.screened.filter("well_formed").drop("well_formed", "raw")

    @property
    def quarantine(self) -> DataFrame:
        """The malformed rows with their raw values and list of ``malformed_columns``."""
        return self.screened.filter("NOT well_formed").select("raw.*")

    @property
    def malformed_cells(self) -> DataFrame:
        """One row per malformed cell, with its ``column_name`` and ``raw_value``."""
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {name}" for name in self._parsed_columns
        )
        exploded_df = self.quarantine.selectExpr(
            "*", "explode(malformed_columns) AS column_name"
        )
        return exploded_df.selectExpr(
            "internal_id",
            "exported_at",
            "column_name",
            f"CASE column_name {when_clauses} END AS raw_value",
        )

    def require_well_formed(self) -> None:
        """Raise :class:`MalformedInvoiceError` if any cell is malformed."""
        cell = self.malformed_cells.first()
        if cell and cell.column_name == BROKEN_RECORD.name:
            raise MalformedInvoiceError(
                f"A record does not fit its header: {cell.raw_value!r}"
            )
        if cell:
            raise MalformedInvoiceError(
                f"Invoice {cell.internal_id} has a malformed {cell.column_name} {cell.raw_value!r}"
            )


def _is_malformed(column: str) -> str:
    nullable = column != "internal_id"
    return (
        f"(_{column} IS NULL AND {is_present(column)})"
        if nullable
        else f"_{column} IS NULL"
    )


def with_contract_month(invoices: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``contract_month``, dropping rows with a null contract start or required column."""
    complete_df = invoices.dropna(subset=["contract_start", *required_cols])
    return complete_df.selectExpr(
        "*", f"{truncate_to_month('contract_start')} AS contract_month"
    )
