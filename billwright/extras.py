"""Pass through extra input columns that are not part of the declared schema.

Extras are packed into one array of (origin, header, value) structs, so business rules can ignore
them and their headers cannot collide with column names. They are unpacked only for file output.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from billwright.errors import SchemaError
from billwright.functions.quoting import literal, quote
from billwright.layout import Layout
from billwright.schemas import CHECKED, EXTRAS

EMPTY_EXTRAS = f"CAST(array() AS {EXTRAS.type})"

# An Excel worksheet is limited to 16,384 columns.
_MAX_EXTRA_COLUMNS = 16_384 - len(CHECKED.fields)


def arrays_to_extras(origin: str, headers: str, values: str) -> str:
    """Build SQL that zips header and value arrays into extras, dropping null or empty values."""
    entries = (
        f"zip_with({headers}, {values}, (h, v) -> struct({literal(origin)}, h, v))"
    )
    return f"filter(CAST({entries} AS {EXTRAS.type}), c -> c.header IS NOT NULL AND c.value != '')"


def columns_to_extras(origin: str, columns: Iterable[str]) -> str:
    """Build SQL that packs columns into extras, using the column names as headers."""
    columns = list(columns)
    headers = f"array({', '.join(map(literal, columns))})"
    return arrays_to_extras(
        origin, headers, f"array({', '.join(f'string({quote(c)})' for c in columns)})"
    )


def get_extras_expr(df: DataFrame, name: str = EXTRAS.name) -> str:
    """Return SQL for the named extras column, or for an empty array if it is missing."""
    return name if name in df.columns else EMPTY_EXTRAS


@dataclass(frozen=True)
class ExtraColumns:
    """Output columns for extras, one per (origin, header) pair in ``sources``."""

    sources: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, df: DataFrame) -> ExtraColumns:
        """Infer the output columns from the extras in ``df``."""
        pairs_df = (
            df.selectExpr(f"inline({get_extras_expr(df)})")
            .select("origin", "header")
            .distinct()
        )
        pairs = pairs_df.take(_MAX_EXTRA_COLUMNS + 1)
        if len(pairs) > _MAX_EXTRA_COLUMNS:
            raise SchemaError(
                "The inputs have more extra columns than a sheet can hold"
            )
        return cls(tuple(sorted(map(tuple, pairs))))

    def added_to(self, layout: Layout) -> Layout:
        """Return the layout with these columns appended, using ``origin: header`` headers.

        Duplicate headers (compared case-insensitively) get a numeric suffix.
        """
        used_headers = {header.lower() for header in layout.headers}
        fields = list(layout)
        for index, (origin, header) in enumerate(self.sources):
            candidates = (f"{origin}: {header}" + f" ({n})" * (n > 1) for n in count(1))
            unique_header = next(
                name for name in candidates if name.lower() not in used_headers
            )
            used_headers.add(unique_header.lower())
            fields.append((f"_extra_{index}", "string", unique_header))
        return Layout(layout.name, fields)

    def spread(self, df: DataFrame) -> DataFrame:
        """Unpack the extras array into separate columns appended to ``df``."""
        extras_expr = get_extras_expr(df)
        column_exprs = (
            f"get(filter({extras_expr}, c -> c.origin = {literal(origin)}"
            f" AND c.header = {literal(header)}), 0).value AS _extra_{index}"
            for index, (origin, header) in enumerate(self.sources)
        )
        return df.selectExpr("*", *column_exprs)

    def gathered(self) -> str:
        """Build SQL that repacks these columns into extras after reading a file back."""
        array_exprs = (
            arrays_to_extras(
                origin, f"array({literal(header)})", f"array(_extra_{index})"
            )
            for index, (origin, header) in enumerate(self.sources)
        )
        return f"concat({', '.join([EMPTY_EXTRAS, *array_exprs])})"
