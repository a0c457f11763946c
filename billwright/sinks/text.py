"""CSV and plain text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwright.functions.quoting import quote
from billwright.layout import Layout


def write_csv(df: DataFrame, path: str, layout: Layout, header: bool = True) -> None:
    """Write CSV files with the layout's headers, in a format that round-trips through ``read_csv``."""
    layout.with_headers(df).write.options(
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
    ).csv(path)


def write_boolean_flag(df: DataFrame, path: str, flag: str) -> None:
    """Write the ``flag`` column of a single-row DataFrame to a text file as ``True`` or ``False``."""
    df.selectExpr(f"if({quote(flag)}, 'True', 'False')").write.text(path)
