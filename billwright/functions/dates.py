"""SQL expressions for dates, independent of the current time and the session time zone."""

from __future__ import annotations

from datetime import date

from billwright.functions.quoting import literal
from billwright.functions.text import contains_any

# Formats required by the portal for date columns and descriptions, respectively.
DATE_FORMAT = "MM/dd/yyyy"
SHORT_DATE_FORMAT = "MM/dd"

_US_DATE_PATTERN = r"\d\d?/\d\d?/(?!0000)\d{4}"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d?:\d\d(?::\d\d)?"


def parse_timestamp(text: str) -> str:
    """Parse ``M/d/yyyy`` or ``yyyy-MM-dd`` with optional ``H:mm[:ss]``; null for anything else.

    The string is reordered to year-month-day, with a fast path for the common format. The cast
    then returns null for invalid dates and times.
    """
    year = f"substring_index({text}, '/', -1)"
    month_and_day = f"substring_index({text}, '/', 2)"
    iso = rf"""CASE
        WHEN {text} RLIKE r'^{_US_DATE_PATTERN}\z'
            THEN concat({year}, '-', replace({month_and_day}, '/', '-'))
        WHEN {text} RLIKE r'^ *(?:{_US_DATE_PATTERN}|{_ISO_DATE_PATTERN})(?: {_TIME_PATTERN})? *\z'
            THEN regexp_replace({text}, r'^ *(\d+)/(\d+)/(\d+)', '$3-$1-$2')
    END"""
    return f"try_cast({iso} AS TIMESTAMP_NTZ)"


def may_match_date(text: str, day: date) -> str:
    """Build a cheap prefilter that keeps every string :func:`parse_timestamp` maps to ``day``."""
    us_variants = [f"{day.month}/{day.day:0{width}}/{day.year:04}" for width in (1, 2)]
    return contains_any(text, [*us_variants, day.isoformat()])


def truncate_to_day(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({truncate_to_day(timestamp)}, 'MM')"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return f"(12 * (year({end}) - year({start})) + month({end}) - month({start}))"


def prior_month_bounds(day: str) -> tuple[str, str]:
    """Return the first and last dates of the previous month, relative to ``day``."""
    return (
        f"add_months({truncate_to_month(day)}, -1)",
        f"date_sub({truncate_to_month(day)}, 1)",
    )


def in_trailing_days(timestamp: str, day: str, days: int) -> str:
    """Check whether a timestamp is in ``[day - days, day]``, with both bounds at midnight."""
    window_start = f"CAST(date_sub({day}, {days:d}) AS TIMESTAMP_NTZ)"
    return f"({timestamp} >= {window_start} AND {timestamp} <= CAST({day} AS TIMESTAMP_NTZ))"


def spans_prior_month(start: str, end: str, day: str) -> str:
    """Check whether the period is exactly the previous calendar month, relative to ``day``."""
    month_start, month_end = prior_month_bounds(day)
    return f"({truncate_to_day(start)} = {month_start} AND {truncate_to_day(end)} = {month_end})"


def format_date(day: str, pattern: str = DATE_FORMAT) -> str:
    """Format a date as a string."""
    return f"date_format({day}, {literal(pattern)})"


def format_period(start: str, end: str) -> str:
    """Format a period as ``MM/dd-MM/dd``; null if either date is null."""
    start_str = format_date(start, SHORT_DATE_FORMAT)
    end_str = format_date(end, SHORT_DATE_FORMAT)
    return f"concat({start_str}, '-', {end_str})"


def common_date_or_null(timestamp: str) -> str:
    """Aggregate to the date shared by all rows; null if any date differs or is null."""
    day = truncate_to_day(timestamp)
    return f"if(min({day}) = max({day}) AND count({day}) = count(*), min({day}), NULL)"
