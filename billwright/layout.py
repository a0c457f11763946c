"""Table schema definitions: column names, data types and file headers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from billwright.errors import SchemaError
from billwright.functions.quoting import quote

# Maps each declared type to the source types that can be cast to it losslessly.
_UPCAST_SOURCE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "string": {"tinyint", "smallint", "int", "bigint"},
    "timestamp_ntz": {"timestamp", "date"},
}


class Field(NamedTuple):
    """A column definition. ``header`` is its title in CSV files and workbooks."""

    name: str
    type: str
    header: str


class Layout:
    """The ordered column definitions of a named table."""

    def __init__(self, name: str, fields: Iterable[tuple[str, str, str]]):
        self.name = name
        self.fields = tuple(Field(*field) for field in fields)

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self]

    @property
    def headers(self) -> list[str]:
        """The file headers in order."""
        return [field.header for field in self]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{quote(field.name)} {field.type}" for field in self)

    def without(self, *names: str) -> Layout:
        """Return a copy of this layout without the given columns."""
        return Layout(self.name, (field for field in self if field.name not in names))

    def headed(self, headers: Mapping[str, str], table: str) -> Layout:
        """Return a copy with the overrides in ``headers``, keyed by ``<table>.<column>``."""
        resolved_headers = (
            headers.get(f"{table}.{field.name}", field.header) for field in self
        )
        return Layout(
            self.name,
            (field._replace(header=h) for field, h in zip(self, resolved_headers)),
        )

    def as_text(self) -> Layout:
        """Return a copy of this layout with every column typed as string."""
        return Layout(self.name, (field._replace(type="string") for field in self))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Create an empty DataFrame with this schema."""
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS {quote(field.name)}" for field in self
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def select(self, df: DataFrame) -> DataFrame:
        """Select this layout's columns from ``df``, in order."""
        return df.selectExpr(*map(quote, self.names))

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Select this layout's columns from ``df``, aliased to their file headers."""
        return df.selectExpr(
            *(f"{quote(field.name)} AS {quote(field.header)}" for field in self)
        )

    def require(self, required: Iterable[str], available: Iterable[str]) -> None:
        """Raise :class:`SchemaError` listing any required columns that are missing."""
        available = set(available)
        missing = [name for name in required if name not in available]
        if missing:
            raise SchemaError(
                f"{self.name} lacks the column(s) {', '.join(map(repr, missing))}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate that ``df`` has these columns in compatible types, then select and cast them."""
        actual_types = dict(df.dtypes)
        if list(actual_types.items()) == [(field.name, field.type) for field in self]:
            return df
        self.require(self.names, actual_types)
        for name, expected_type, _ in self:
            if actual_types[name] not in {
                expected_type,
                "void",
                *_UPCAST_SOURCE_TYPES.get(expected_type, ()),
            }:
                raise SchemaError(
                    f"{self.name}.{name} is {actual_types[name]}, not {expected_type}"
                )
        return df.selectExpr(
            *(
                f"CAST({quote(field.name)} AS {field.type}) AS {quote(field.name)}"
                for field in self
            )
        )
