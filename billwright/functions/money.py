"""SQL expressions for money. Amounts are decimals, so exactly funded groups pass funds checks."""

from __future__ import annotations

import re

from billwright.functions.quoting import literal

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Amounts are digits with an optional fractional part. Dollar signs and commas may appear anywhere.
# Either a leading minus sign or an opening parenthesis marks a negative amount.
_PLAIN_AMOUNT_PATTERN = r"^ *[$,]*+-?[$,]*+\d[\d$,]*+(?:\.[$,]*+\d[\d$,]*+)? *\z"
_PARENTHESIZED_AMOUNT_PATTERN = (
    r"^(?=[^(]*+\() *[$,()]*+\d[\d$,()]*+(?:\.[$,()]*+\d[\d$,()]*+)? *\z"
)

# The common format, limited to lengths that cannot overflow AMOUNT_TYPE.
_COMMON_AMOUNT_PATTERN = r"^\$?\d[\d,]{0,14}+\.\d\d\z"


def parse_money(text: str) -> str:
    """Parse an amount such as ``$1,234.50``, ``-$5`` or ``($10)``; null if invalid or too large."""
    number = f"""CASE
        WHEN {text} RLIKE {literal(_PLAIN_AMOUNT_PATTERN)} THEN replace(replace({text}, '$'), ',')
        WHEN {text} RLIKE {literal(_PARENTHESIZED_AMOUNT_PATTERN)} THEN '-' || translate({text}, '$,() ', '')
    END"""
    return f"try_cast({number} AS {AMOUNT_TYPE})"


def is_money(text: str) -> str:
    """Check whether :func:`parse_money` would succeed, skipping the cast for the common format."""
    return f"if({text} RLIKE {literal(_COMMON_AMOUNT_PATTERN)}, true, {parse_money(text)} IS NOT NULL)"


def extract_amount(text: str, label: str) -> str:
    """Extract the first unsigned number directly after ``label``; null if missing or too large."""
    pattern = re.escape(label) + r"([0-9][0-9,]*(?:\.[0-9]+)?)"
    digits = f"replace(regexp_extract({text}, {literal(pattern)}, 1), ',')"
    return f"try_cast(nullif({digits}, '') AS {AMOUNT_TYPE})"


def sum_or_null(amount: str) -> str:
    """Sum a group's non-null amounts; null if there are none."""
    return f"CAST(sum({amount}) AS {TOTAL_TYPE})"


def sum_or_zero(amount: str, where: str = "true") -> str:
    """Sum a group's non-null amounts over rows matching ``where``; 0 if there are none."""
    return f"CAST(coalesce(sum(if({where}, {amount}, NULL)), 0) AS {TOTAL_TYPE})"


def common_or_sum(amount: str) -> str:
    """Aggregate to the common value if all non-null amounts are equal, otherwise to their sum."""
    return f"CAST(if(min({amount}) = max({amount}), min({amount}), sum({amount})) AS {TOTAL_TYPE})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles; null if the denominator is null or 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def within_budget(total: str, available: str) -> str:
    """Check whether the available balance covers the total; false if either is null."""
    return f"coalesce({total} <= {available}, false)"


def tax_percentage(tax: str, subtotal: str) -> str:
    """Compute ``100 * tax / subtotal``, rounded half-even to two places; null if subtotal is 0.

    Double precision is enough for most rows. Both double and decimal division can mistake a near
    tie for an exact tie, so those rows are rounded using the exact remainder above an even
    hundredth.
    """
    estimate = f"(1e4 * double({tax}) / double({subtotal}))"
    is_safe_to_round = (
        f"abs({estimate}) < 1e8 AND abs({estimate} - rint({estimate})) < 0.499999D"
    )
    scaled_tax = f"(abs({tax}) * 10000)"
    divisor = f"abs({subtotal})"
    remainder = f"({scaled_tax} % (2 * {divisor}))"
    even_quotient = f"CAST(({scaled_tax} - {remainder}) / {divisor} AS DECIMAL(32, 0))"
    increment = f"CASE WHEN 2 * {remainder} <= {divisor} THEN 0 WHEN 2 * {remainder} < 3 * {divisor} THEN 1 ELSE 2 END"
    return f"""CASE
        WHEN {subtotal} = 0 THEN NULL
        WHEN {is_safe_to_round} THEN CAST(int(rint({estimate})) * 0.01 AS {TOTAL_TYPE})
        ELSE try_cast(({even_quotient} + {increment}) * if({estimate} < 0, -0.01, 0.01) AS {TOTAL_TYPE})
    END"""


def tax_flag(tax: str) -> str:
    """Derive the portal's tax flag: ``NO`` for zero tax, otherwise ``YES`` (including null)."""
    return f"if({tax} = 0, 'NO', 'YES')"
