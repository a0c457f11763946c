"""Resolve a job's inputs and load each with its declared schema."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from billwright import schemas
from billwright.errors import InputError, SchemaError
from billwright.extras import columns_to_extras
from billwright.layout import Layout
from billwright.operators.columns import project_to_layout
from billwright.operators.ordering import with_row_number
from billwright.session import background
from billwright.settings import DEFAULTS, Settings
from billwright.sources.csv import read_csv
from billwright.sources.folders import read_folder, spread
from billwright.sources.workbooks import SheetSpec, scan_workbooks

InputSource = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]

LAYOUTS = {
    layout.name: layout
    for layout in (
        schemas.RAW_INVOICES,
        schemas.SITE_MASTER,
        schemas.SITE_ALIASES,
        schemas.PO_SHEET_ROWS,
        schemas.CONSOLIDATION_MAP,
        schemas.PORTAL_ECHO,
        schemas.INVOICE_FILES,
        schemas.PO_WORKBOOKS,
        schemas.SITE_WORKBOOKS,
    )
}

# Outputs of upstream stages that a job can reuse instead of recomputing.
INTERMEDIATE_LAYOUTS = {
    "prepared": schemas.PREPARED,
    "lines": schemas.PO_LINES,
    "accepted": schemas.CHECKED,
    "refused": schemas.REFUSED,
    "upload": schemas.UPLOAD,
    "members": schemas.UPLOAD_MEMBERS,
}
_ALL_LAYOUTS = LAYOUTS | INTERMEDIATE_LAYOUTS

# Glob pattern for each input that is a folder of files.
FILE_PATTERNS = {
    "invoice_files": "*.csv",
    "po_workbooks": "*.xlsx",
    "site_workbooks": "*.xlsx",
}

# Columns absent from CSV files and workbooks, mapped to the metadata columns that populate them.
_FILE_METADATA_COLUMNS = {
    "row_id": "position",
    "exported_at": "modified_at",
    "received_at": "modified_at",
}

# Inputs whose additional columns can be passed through as extras, mapped to their origin tags.
_EXTRAS_ORIGINS = {"invoices": "export", "site_master": "site"}

# Only reports use this column, so it is optional and the pipeline treats it as an extra.
_OPTIONAL_HEADERS = {schemas.DISTRICT.header}


def get_input_paths(folder: str | os.PathLike) -> dict[str, str]:
    """Return the path of each input in a folder of Parquet tables."""
    return {name: f"{os.fspath(folder)}/{name}.parquet" for name in LAYOUTS}


class Inputs:
    """The named inputs of a job.

    ``source`` is a folder containing ``<name>.parquet`` for each input, or a mapping from names
    to DataFrames or paths. Paths ending in ``.csv`` or ``.xlsx`` are read by header name; all
    others are read as Parquet. For inputs in :data:`FILE_PATTERNS`, the path is a folder of raw
    files unless it ends in ``.parquet``, in which case it is a table with one row per file.
    """

    def __init__(
        self, spark: SparkSession, source: InputSource, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self._settings = settings
        self._opened: dict[str, DataFrame] = {}
        self._locations = (
            dict(source) if isinstance(source, Mapping) else get_input_paths(source)
        )
        unknown_names = sorted(set(self._locations) - set(_ALL_LAYOUTS))
        if unknown_names:
            raise InputError(
                f"The input {unknown_names[0]!r} is not one of {', '.join(_ALL_LAYOUTS)}"
            )

    def __contains__(self, name: str) -> bool:
        return name in self._locations

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                self._opened[name] = self._read(name)
            except AnalysisException as error:
                raise InputError(f"Cannot read {name}: {error.getMessage()}") from error
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Load and validate several inputs concurrently."""
        with background(self.spark) as submit:
            futures = [submit(self.__getitem__, name) for name in names]
        return [future.result() for future in futures]

    def location(self, name: str) -> str | DataFrame:
        """Return the path or DataFrame provided for an input."""
        if name not in self:
            raise InputError(f"The input {name!r} was not given")
        location = self._locations[name]
        return (
            location
            if isinstance(location, DataFrame)
            else os.fspath(location).rstrip("/")
        )

    def is_folder_of_files(self, name: str) -> bool:
        """Return whether an input is raw files rather than a table with one row per file."""
        location = self.location(name)
        is_table = isinstance(location, DataFrame) or location.endswith(".parquet")
        return name in FILE_PATTERNS and not is_table

    def _read(self, name: str) -> DataFrame:
        layout = _ALL_LAYOUTS[name]
        location = self.location(name)
        origin = _EXTRAS_ORIGINS.get(name) if self._settings.carry_extras else None
        if isinstance(location, DataFrame):
            return _conform_to_layout(location, layout, origin)
        if self.is_folder_of_files(name):
            files_df = read_folder(self.spark, location, FILE_PATTERNS[name])
            return layout.select(
                files_df.selectExpr("*", "CAST(file_bytes AS STRING) AS file_text")
            )
        if location.endswith((".csv", ".xlsx")):
            return self._read_by_headers(location, name, origin)
        return _conform_to_layout(self.spark.read.parquet(location), layout, origin)

    def _read_by_headers(self, path: str, name: str, origin: str | None) -> DataFrame:
        layout, is_csv = _ALL_LAYOUTS[name], path.endswith(".csv")
        if "src_row" in layout.names:
            raise InputError(
                f"{path} must be Parquet; give workbooks as po_workbooks instead"
            )
        if layout is schemas.RAW_INVOICES:
            # Invalid IDs and malformed records are quarantined like invalid dates or amounts.
            raw_fields = [*schemas.INVOICE.as_text(), schemas.EXPORTED_AT]
            layout = Layout(
                layout.name,
                [*raw_fields, schemas.BROKEN_RECORD] if is_csv else raw_fields,
            )
        file_layout = layout.without(*_FILE_METADATA_COLUMNS).headed(
            self._settings.headers, name
        )
        df = (self._read_csv if is_csv else self._read_workbook)(
            path, file_layout, origin
        )
        if "row_id" in layout.names:
            df = with_row_number(df, ["src_file", "src_row"])
        if origin:
            layout = Layout(layout.name, [*layout, schemas.EXTRAS])
        column_exprs = {
            name: _FILE_METADATA_COLUMNS.get(name, name) for name in layout.names
        }
        return project_to_layout(df, layout, column_exprs)

    def _read_csv(self, path: str, layout: Layout, origin: str | None) -> DataFrame:
        multiline = not self._settings.split_csv
        df = read_csv(
            self.spark, path, layout, multiline, _OPTIONAL_HEADERS, origin
        ).selectExpr(
            "*",
            "_metadata.file_path AS src_file",
            "_metadata.file_modification_time AS modified_at",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS src_row",
        )
        return spread(df)

    def _read_workbook(
        self, path: str, layout: Layout, origin: str | None
    ) -> DataFrame:
        is_site_report = layout.name == schemas.SITE_MASTER.name
        spec = SheetSpec(
            layout,
            header_row=self._settings.site_header_row if is_site_report else 1,
            required=[
                header for header in layout.headers if header not in _OPTIONAL_HEADERS
            ],
            numbers_in_text=True,
            extras_from=origin,
        )
        scan = scan_workbooks(read_folder(self.spark, path), spec).stored()
        failed_file = scan.files.filter("NOT loaded").first()
        if failed_file:
            raise SchemaError(
                f"Cannot read {layout.name} from {failed_file.file_path}: {failed_file.error}"
            )
        return scan.rows


def _conform_to_layout(df: DataFrame, layout: Layout, origin: str | None) -> DataFrame:
    """Conform ``df`` to the layout, keeping all other columns as extras if ``origin`` is set."""
    if not origin:
        return layout.conform(df)
    required_columns = {
        name for name, _, header in layout if header not in _OPTIONAL_HEADERS
    }
    extras_expr = columns_to_extras(
        origin, (name for name in df.columns if name not in required_columns)
    )
    with_extras_df = df.withColumn(schemas.EXTRAS.name, expr(extras_expr))
    return Layout(layout.name, [*layout, schemas.EXTRAS]).conform(with_extras_df)
