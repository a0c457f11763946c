"""Quoting and escaping for SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def quote(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote, names))


def literal(value: str | date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    # Spark applies ${...} variable substitution even inside quotes.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
