"""SQL expressions for codes, keys and free text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from billwright.functions.quoting import literal

# Strings that represent a missing value in the accounting export.
NULL_MARKERS = ("", "nan", "NaN")

# Delimiters for the parts of a group key and for rolled-up values, respectively.
KEY_SEPARATOR = " - "
VALUE_SEPARATOR = " + "

_LEADING_TOKEN_PATTERN = r"^\p{IsWhite_Space}*+((?:[^- ]*[^-\p{IsWhite_Space}])?)"
_WORD_STEM_PATTERN = r"(\p{L}{3,}?(?=(?:ing|ed|s)?(?!\p{L}))|\p{L}+)\p{L}*"


def is_present(text: str) -> str:
    """Check that a value is neither null nor a null marker."""
    return f"({text} IS NOT NULL AND {text} NOT IN ({', '.join(map(literal, NULL_MARKERS))}))"


def missing_to_null(text: str) -> str:
    """Replace null markers with null."""
    return f"if({is_present(text)}, {text}, NULL)"


def parse_id(text: str) -> str:
    """Parse a string of ASCII digits as a bigint; null for anything else."""
    return rf"if({text} RLIKE r'^[0-9]+\z', try_cast({text} AS BIGINT), NULL)"


def parse_whole_number(text: str) -> str:
    """Parse a whole number in any notation, such as ``7``, ``7.0`` or ``1E3``, as a bigint."""
    number = f"try_cast({text} AS DECIMAL(38, 18))"
    return f"if({number} % 1 = 0, try_cast({number} AS BIGINT), NULL)"


def prefix_key(code: str, length: int) -> str:
    """Truncate a code to at most ``length`` characters."""
    return f"substring({code}, 1, {length:d})"


def composite_key(*parts: str, separator: str = KEY_SEPARATOR) -> str:
    """Concatenate the parts into a composite key; null if any part is null."""
    return "concat(" + f", {literal(separator)}, ".join(parts) + ")"


def leading_token(text: str) -> str:
    """Extract the first token before a space or hyphen, trimming Unicode whitespace."""
    return f"regexp_extract({text}, {literal(_LEADING_TOKEN_PATTERN)}, 1)"


def file_stem(name: str) -> str:
    """Strip the last extension, if any, from a file name."""
    suffix_length = (
        f"if(contains({name}, '.'), length(substring_index({name}, '.', -1)) + 1, 0)"
    )
    return f"substring({name}, 1, length({name}) - {suffix_length})"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def normalize_code(code: str) -> str:
    """Trim a code and uppercase its ASCII letters for fuzzy matching."""
    return ascii_upper(f"trim({code})")


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check for any of the substrings (case-sensitive). Supports Parquet predicate pushdown."""
    predicates = [f"contains({text}, {literal(s)})" for s in dict.fromkeys(substrings)]
    return f"({' OR '.join(predicates) or 'false'})"


def contains_any_ignore_case(text: str, *phrases: str) -> str:
    """Check whether the text contains any of the phrases, ignoring ASCII case; false for null."""
    if not phrases:
        return "false"
    pattern = "(?i)" + "|".join(map(re.escape, phrases))
    return f"({text} IS NOT NULL AND {text} RLIKE {literal(pattern)})"


def word_stems(text: str) -> str:
    """Extract distinct lowercase word stems in order, stripping common English suffixes."""
    return f"array_distinct(regexp_extract_all(lower({text}), {literal(_WORD_STEM_PATTERN)}, 1))"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true."""
    labels = ", ".join(
        f"if({expr}, {literal(label)}, NULL)" for label, expr in conditions.items()
    )
    return f"array_compact(CAST(array({labels}) AS ARRAY<STRING>))"


def concat_distinct(text: str) -> str:
    """Concatenate a group's distinct values in code point order; null if there are none."""
    joined = f"array_join(sort_array(collect_set({text})), {literal(VALUE_SEPARATOR)})"
    return f"if(count({text}) > 0, {joined}, NULL)"
