"""Configuration for a billing run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from billwright.schemas import TABLES_WITH_HEADERS

# Excel's limit of 1,048,576 rows per sheet, minus the header row.
ROWS_PER_SHEET = 1_048_575


@dataclass(frozen=True)
class Settings:
    """Settings for a billing run. The defaults match the example month in the README.

    Attributes:
        run_date: Date of the run. The previous month is billed; jobs never read the system clock.
        parent_codes: An invoice is in scope when its parent account contains one of these codes.
        window_days: Lookback window for invoice dates, in days before the run date.
        site_key_length: Length of the site code prefix that identifies a site on a PO.
        review_phrases: Descriptions containing any of these phrases are flagged for review.
        bill_to_entity: The customer's name in the portal.
        payee_entity: The biller's name in the portal.
        site_header_row: Row number of the header in site report sheets.
        rows_per_workbook: Maximum rows per workbook before the output rolls over to a new one.
            Defaults to the sheet row limit.
        headers: Header overrides for input and output files, keyed by ``table.column``, e.g.
            ``{"tracking.source_number": "Ledger Number"}``. See ``schemas.TABLES_WITH_HEADERS``.
        carry_extras: Pass extra columns from the export and the site list through to the
            prepared, accepted and refused invoice files.
        split_csv: Split each CSV file across tasks. Enable only if no field contains a line break.
        strict: Fail on a malformed record, date or amount instead of quarantining the row.
            Streaming jobs ignore this, since the row would block the stream permanently.
        hold_flagged: Exclude groups that match a review phrase from the upload.
        collapse_equal: Aggregate equal amounts to their common value instead of their sum. This
            understates groups of equal-amount invoices; use it only to reproduce legacy uploads.
    """

    run_date: date = date(2024, 3, 15)
    parent_codes: tuple[str, ...] = ("P100", "P200")
    window_days: int = 28
    site_key_length: int = 4
    review_phrases: tuple[str, ...] = ("parking lot", "quarterly sweeping")
    bill_to_entity: str = "Example Customer"
    payee_entity: str = "Example Services"
    site_header_row: int = 7
    rows_per_workbook: int = ROWS_PER_SHEET
    headers: Mapping[str, str] = field(default_factory=dict, hash=False)
    carry_extras: bool = False
    split_csv: bool = False
    strict: bool = False
    hold_flagged: bool = False
    collapse_equal: bool = False

    def __post_init__(self) -> None:
        if type(self.run_date) is not date:
            raise ValueError("run_date must be a date without a time of day")
        for name in ("parent_codes", "review_phrases"):
            values = getattr(self, name)
            if isinstance(values, str) or not all(values):
                raise ValueError(f"{name} must be a sequence of non-empty strings")
        if self.window_days < 0:
            raise ValueError("window_days must not be negative")
        for name in ("site_key_length", "site_header_row", "rows_per_workbook"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        tables = TABLES_WITH_HEADERS.items()
        known_columns = {
            f"{name}.{column}" for name, layout in tables for column in layout.names
        }
        if unknown_columns := sorted(self.headers.keys() - known_columns):
            raise ValueError(
                f"There is no column {unknown_columns[0]} to give a header"
            )
        for name, layout in tables:
            headers = [
                header.lower() for header in layout.headed(self.headers, name).headers
            ]
            if not all(headers) or len(set(headers)) < len(headers):
                raise ValueError(
                    f"The headers of {name} must differ and must not be empty"
                )

    @property
    def month_end(self) -> date:
        """The last day of the month being billed."""
        return self.run_date - timedelta(days=self.run_date.day)

    @property
    def month_start(self) -> date:
        """The first day of the month being billed."""
        return self.month_end.replace(day=1)


DEFAULTS = Settings()
