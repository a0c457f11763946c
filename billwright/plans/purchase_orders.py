"""Stage 2: parse the PO number, site and remaining balance of each purchase order line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwright import schemas
from billwright.errors import InputError
from billwright.functions.money import extract_amount, sum_or_null
from billwright.functions.text import file_stem, leading_token, prefix_key
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join, anti_join
from billwright.settings import Settings
from billwright.sources.workbooks import SheetSpec, WorkbookScan, scan_workbooks

# Prefix of the remaining balance in a line's "Item Amount" cell.
BALANCE_LABEL = "Available: $"

# The portal inserts one row of hints between a sheet's header and its data rows.
HINT_ROWS = 1
IS_LINE = f"src_row > {HINT_ROWS}"

LINE_KEY = ["po_number", "site_key"]


def scan_po_workbooks(files_df: DataFrame) -> WorkbookScan:
    """Read the ``<PO>.xlsx`` files at the top level of the download folder."""
    workbooks_df = files_df.filter(
        "endswith(file_path, '.xlsx') AND NOT contains(file_path, '/')"
    )
    spec = SheetSpec(schemas.PO_SHEET, skip_rows=HINT_ROWS, numbers_in_text=True)
    return scan_workbooks(workbooks_df, spec)


def load_manifest(scan: WorkbookScan) -> DataFrame:
    """Return each workbook's PO number, load status, and line count or error."""
    return scan.files.selectExpr(
        "file_path",
        f"{file_stem('file_path')} AS po_number",
        "loaded",
        "row_count AS line_count",
        "error",
    )


def require_loaded_workbook(scan: WorkbookScan) -> None:
    """Raise :class:`InputError` if no workbook loaded, which would leave every invoice unfunded."""
    if scan.files.filter("loaded").isEmpty():
        raise InputError("No purchase order workbook could be loaded")


def parse_lines(sheet_rows_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse sheet rows into PO lines with a PO number, site name, site key and balance."""
    lines_df = sheet_rows_df.filter(IS_LINE).selectExpr(
        "*",
        f"{file_stem('src_file')} AS po_number",
        f"{leading_token('line_description')} AS site_name",
        f"{extract_amount('item_amount', BALANCE_LABEL)} AS available",
    )
    return with_site_key(lines_df, "site_name", settings)


def with_site_key(df: DataFrame, site_col: str, settings: Settings) -> DataFrame:
    """Add ``site_key``, the site code prefix used as the join key to purchase order lines."""
    return df.selectExpr(
        "*", f"{prefix_key(site_col, settings.site_key_length)} AS site_key"
    )


def summarise_po_lines(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines to one row per purchase order and site key to prevent join fan-out."""
    return aggregate(
        lines_df,
        LINE_KEY,
        line_count="count(*)",
        unknown_count="count_if(available IS NULL)",
        lowest_available="min(available)",
        first_line="min(po_line)",
        available_total=sum_or_null("available"),
    )


def match_lines(
    groups_df: DataFrame, summary_df: DataFrame, value_expr: str, settings: Settings
) -> DataFrame:
    """Look up ``value_expr`` in the line summary for each group's site and billing site.

    The results are added as ``own`` and ``partner``; each is null when no line matches.
    """
    for output_col, site_col in (("own", "site"), ("partner", "billing_site")):
        lookup_df = summary_df.selectExpr(*LINE_KEY, f"{value_expr} AS {output_col}")
        groups_df = lookup_join(
            with_site_key(groups_df, site_col, settings), lookup_df, LINE_KEY
        ).drop("site_key")
    return groups_df


def upsert_po_lines(
    lines_df: DataFrame, scan: WorkbookScan, settings: Settings
) -> DataFrame:
    """Upsert lines by purchase order, replacing all lines of each PO whose workbook loaded.

    ``lines_df`` must have a ``refreshed`` column. It is set to true for lines from ``scan``.
    """
    unchanged_df = anti_join(
        lines_df, load_manifest(scan).filter("loaded"), ["po_number"]
    )
    updates_df = schemas.PO_LINES.select(parse_lines(scan.rows, settings))
    return updates_df.selectExpr("*", "true AS refreshed").unionByName(unchanged_df)
