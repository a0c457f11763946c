"""A synthetic billing month, small enough to compute every expected result by hand.

AAA1 and AAA1X share the site key AAA1, and each is individually within PO1's balance of 300.
BBB1 and BBB2 have a pooled total of 120 against PO2's balance of 100. CCC1 has one invoice with a
mistyped PO number and two on PO3 with conflicting invoice dates.
"""

from datetime import datetime

from tests.builders import (
    alias,
    make_file_row,
    invoice,
    make_invoice_csv,
    po_line,
    make_po_workbook,
    make_site_report,
)

LATE_EXPORT_TIME = datetime(2024, 4, 2)


def _make_period(start, end, invoice_date):
    return {"contract_start": start, "contract_end": end, "invoice_date": invoice_date}


_NOVEMBER = _make_period("11/1/2023", "11/30/2023", "12/1/2023")
_HALF_JANUARY = _make_period("1/1/2024", "1/15/2024", "2/1/2024")

_CORRECTIONS = [
    invoice(1, "$90", "AAA1"),
    invoice(3, "$50", "AAA1X", "PO2"),
    invoice(8, "$20", "CCC1", "PO3"),
    invoice(20, "$30", "AAA1"),
    invoice(21, "$1", "AAA1X", document_number="CON1"),
]

TABLES = {
    "invoices": [
        invoice(1, "$100", "AAA1"),
        *[invoice(2, "$100", "AAA1")] * 2,
        invoice(3, "$50", "AAA1X", exported_at=LATE_EXPORT_TIME),
        invoice(4, "$80", "BBB1", "PO2"),
        invoice(5, "$40", "BBB2", "PO2"),
        invoice(6, "$15", "CCC1", "po3"),
        invoice(7, "$10", "CCC1", "PO3"),
        invoice(8, "$20", "CCC1", "PO3", invoice_date="3/2/2024"),
        invoice(9, "$7", "GONE"),
        invoice(10, "abc", "AAA1"),
        invoice(11, "$5", "AAA1", None),
        invoice(12, "$60", "AAA1", **_NOVEMBER),
        invoice(12, "$70", "AAA1", exported_at=LATE_EXPORT_TIME, **_NOVEMBER),
        invoice(13, "$200", "AAA1", subtotal="$100", tax_amount="$10", **_HALF_JANUARY),
        invoice(14, "$9", "BBB1", "PO2", invoice_date="3/20/2024"),
    ],
    "site_master": [
        {"site": site, "site_type": site_type, "district": district}
        for site, site_type, district in [
            ("AAA1", "Depot", "East"),
            ("AAA1X", "Depot", "East"),
            ("BBB1", "Yard", "West"),
            ("BBB2", "Yard", "West"),
            ("CCC1", "Shop", None),
            ("AAA1", "Other", "North"),
        ]
    ],
    "site_aliases": [alias("BBB1", "BBB2"), alias("BBB2", "BBB1")],
    "po_lines": [
        po_line("AAA1", "300"),
        po_line("BBB1", "100", "PO2"),
        po_line("CCC1", "1,000", "PO3"),
        po_line("CCC1", "50", "PO99"),
    ],
    "consolidation_map": [
        {"group_key": key, "consolidated_number": number}
        for key, number in [
            ("AAA1 - PO1", "CON1"),
            ("AAA1X - PO1", "CON1"),
            ("AAA1 - PO1", "CON2"),
            ("ZZZ1 - PO7", "CON7"),
        ]
    ],
    "portal_echo": [{"invoice_number": number} for number in ("con1 ", "OLD", "OLD")],
    "invoice_files": [
        make_file_row(
            "april.csv", make_invoice_csv(_CORRECTIONS), datetime(2024, 4, 20)
        )
    ],
    "site_workbooks": [make_file_row("sites.xlsx", make_site_report(["GONE", "Shop"]))],
    "po_workbooks": [
        make_file_row(
            "PO1.xlsx",
            make_po_workbook(
                po_line("AAA1", "100", number=4), po_line("GONE", "10", number=5)
            ),
        ),
        make_file_row("PO3.xlsx", make_po_workbook(po_line("CCC1", "30"))),
    ],
}
