"""Builders for small test input tables and workbooks. All names and amounts are synthetic."""

import csv
import io
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from billwright import schemas
from billwright.sources.inputs import LAYOUTS

EXPORTED_AT = datetime(2024, 3, 10, 12)
DELIVERED_AT = datetime(2024, 3, 20, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def invoice(internal_id, total="$100.00", site="ABC1", po_number="PO1", **cells):
    """Build a raw invoice that is billable in the example month; ``cells`` overrides fields."""
    return {
        "internal_id": internal_id,
        "document_number": f"INV{internal_id}",
        "invoice_date": "3/1/2024",
        "contract_start": "2/1/2024",
        "contract_end": "2/29/2024",
        "subtotal": total,
        "tax_amount": "$0.00",
        "total": total,
        "parent_account": "P100 North",
        "site": site,
        "billing_group": "Depot",
        "po_number": po_number,
        "description": "Cleaning",
        "exported_at": EXPORTED_AT,
        **cells,
    }


def po_line(site="ABC1", available="1,000.00", po_number="PO1", number=1):
    """Build a purchase order sheet row; ``available=None`` omits the balance."""
    balance = "" if available is None else f" Available: ${available}"
    return {
        "src_file": f"{po_number}.xlsx",
        "po_line": number,
        "line_description": f"{site} - Cleaning",
        "item_amount": f"$5,000.00{balance}",
    }


def alias(site, partner_site):
    return {"site": site, "partner_site": partner_site}


def make_file_row(file_path, content, modified_at=DELIVERED_AT):
    """Build a row for an input table that represents a folder of files."""
    column = "file_text" if isinstance(content, str) else "file_bytes"
    return {"file_path": file_path, "modified_at": modified_at, column: content}


def write_table(path, name, rows):
    """Write an input table as Parquet, filling in row numbers where they are missing."""
    schema = pa.schema(
        {field.name: _ARROW_TYPES[field.type] for field in LAYOUTS[name]}
    )
    numbered_rows = [
        {"row_id": index, "src_row": index + 2, "received_at": DELIVERED_AT, **row}
        for index, row in enumerate(rows)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_tables(folder, **tables):
    """Write all input tables. The site master defaults to all billed sites."""
    sites = dict.fromkeys(row["site"] for row in tables.get("invoices", []))
    tables.setdefault(
        "site_master", [{"site": site, "site_type": "Depot"} for site in sites]
    )
    for name in LAYOUTS:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def make_invoice_csv(invoices, line_terminator="\n"):
    records = [[row[name] for name in schemas.INVOICE.names] for row in invoices]
    return make_csv_text([schemas.INVOICE.headers, *records], line_terminator)


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_xlsx_package(sheet_data, shared_strings=""):
    """Build an XLSX file from its first sheet's XML, archiving that sheet after the second one."""

    def make_rels_xml(*relationships):
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(relationships)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'

    other_sheet = '<row r="9"><c r="A9"><v>9</v></c></row>'
    parts = {
        "_rels/.rels": make_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="A" sheetId="2" r:id="r1"/><sheet name="B" sheetId="1" r:id="r0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": make_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    for number, data in enumerate([other_sheet, sheet_data], 1):
        parts[f"xl/worksheets/sheet{number}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{data}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(rows, shared=True):
    """Build a workbook from rows of strings and numbers, with None for empty cells."""
    shared_strings, sheet_xml = [], ""
    for number, row in enumerate(rows, 1):
        sheet_xml += f'<row r="{number}">'
        for col_index, value in enumerate(row):
            cell_ref = f"{chr(ord('A') + col_index)}{number}"
            if isinstance(value, str):
                text = f'<t xml:space="preserve">{escape(value)}</t>'
                if shared:
                    sheet_xml += (
                        f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                    )
                    shared_strings.append(f"<si>{text}</si>")
                else:
                    sheet_xml += f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
            elif value is not None:
                sheet_xml += f'<c r="{cell_ref}"><v>{value}</v></c>'
        sheet_xml += "</row>"
    return make_xlsx_package(sheet_xml, "".join(shared_strings))


def make_po_workbook(*lines):
    """A purchase order workbook with its hint row and the given :func:`po_line` rows."""
    hint_row = [9, "HINT - Choose the lines", None, None, None, "Available: $1"]
    cells = [[line.get(name) for name in schemas.PO_SHEET.names] for line in lines]
    return make_workbook([schemas.PO_SHEET.headers, hint_row, *cells])


def make_site_report(*rows, headers=tuple(schemas.SITE_SHEET.headers)):
    banner = [["Sites"], [], ["Printed", 45366], [], [], []]
    return make_workbook([*banner, headers, *rows], shared=False)
