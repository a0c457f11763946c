"""Schemas for the inputs and output files of a billing run."""

from billwright.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from billwright.layout import Field, Layout

INTERNAL_ID = Field("internal_id", "bigint", "Internal ID")
DOCUMENT_NUMBER = Field("document_number", "string", "Document Number")
SUBTOTAL = Field("subtotal", AMOUNT_TYPE, "Subtotal")
INVOICE_TOTAL = Field("total", AMOUNT_TYPE, "Total")
GROUP_TOTAL = Field("total", TOTAL_TYPE, "Total")
SITE = Field("site", "string", "Location Number")
SITE_CODE = Field("site", "string", "Site Code")
SITE_TYPE = Field("site_type", "string", "Site Type")
SITE_NAME = Field("site_name", "string", "Site Name")
SITE_KEY = Field("site_key", "string", "Site Key")
DISTRICT = Field("district", "string", "District")
BILLING_SITE = Field("billing_site", "string", "Billing Site")
BILLING_GROUP = Field("billing_group", "string", "Customer Billing Group")
PO_NUMBER = Field("po_number", "string", "Customer WO#")
PO_LINE = Field("po_line", "bigint", "PO Line #")
DESCRIPTION = Field("description", "string", "Description")
GROUP_KEY = Field("group_key", "string", "Site - WO#")
CONSOLIDATED_NUMBER = Field("consolidated_number", "string", "Consolidated INV#")
LINE_COUNT = Field("line_count", "bigint", "Line Count")
INVOICE_NUMBER = Field("invoice_number", "string", "Invoice Number")
INVOICE_COUNT = Field("invoice_count", "bigint", "Invoice Count")
SITE_TOTAL = Field("site_total", TOTAL_TYPE, "Site Total")
POOLED_TOTAL = Field("pooled_total", TOTAL_TYPE, "Pooled Total")
AVAILABLE = Field("available", AMOUNT_TYPE, "Available Amount")
WITHIN_BUDGET = Field("within_budget", "boolean", "Within Budget")
ACCEPTED = Field("accepted", "boolean", "Accepted")
EXPORTED_AT = Field("exported_at", "timestamp_ntz", "Exported At")
MODIFIED_AT = Field("modified_at", "timestamp_ntz", "Modified At")
FILE_PATH = Field("file_path", "string", "File")
ROW_ID = Field("row_id", "bigint", "Row")
SRC_FILE = Field("src_file", "string", "Source File")
SRC_ROW = Field("src_row", "bigint", "Source Row")

# Raw text of a malformed CSV record whose field count does not match the header.
BROKEN_RECORD = Field("broken_record", "string", "Broken Record")

# Values of columns not declared in the schema, each tagged with its source input.
EXTRAS = Field(
    "extras", "array<struct<origin:string,header:string,value:string>>", "Extras"
)

# An invoice from the accounting export, after type conversion.
INVOICE = Layout(
    "invoices",
    [
        INTERNAL_ID,
        DOCUMENT_NUMBER,
        ("invoice_date", "timestamp_ntz", "Date"),
        ("contract_start", "timestamp_ntz", "Contract Start"),
        ("contract_end", "timestamp_ntz", "Contract End"),
        SUBTOTAL,
        ("tax_amount", AMOUNT_TYPE, "Tax Amount"),
        INVOICE_TOTAL,
        ("parent_account", "string", "Top Level Parent"),
        SITE,
        BILLING_GROUP,
        PO_NUMBER,
        DESCRIPTION,
    ],
)

# The first sheet of a purchase order workbook.
PO_SHEET = Layout(
    "po_workbooks",
    [
        PO_LINE,
        ("line_description", "string", "Description"),
        ("invoice_qty", "string", "Invoice Qty (?)"),
        ("unit", "string", "Unit (?)"),
        ("unit_price", "string", "Price/Unit"),
        ("item_amount", "string", "Item Amount"),
        ("no_tax", "string", "Do not apply tax (?)"),
        ("line_action", "string", "Action"),
    ],
)

# The first sheet of a site report.
SITE_SHEET = Layout(
    "site_workbooks",
    [
        SITE_CODE,
        SITE_TYPE,
        DISTRICT,
        ("opened", "date", "Opened"),
        ("floor_area", "bigint", "Floor Area"),
    ],
)

# Inputs.

RAW_INVOICES = Layout(
    "invoices", [INTERNAL_ID, *INVOICE.without("internal_id").as_text(), EXPORTED_AT]
)
SITE_MASTER = Layout("site_master", [ROW_ID, SITE_CODE, SITE_TYPE, DISTRICT])
SITE_ALIASES = Layout(
    "site_aliases",
    [ROW_ID, ("site", "string", "Site"), ("partner_site", "string", "Colocated")],
)
PO_SHEET_ROWS = Layout("po_lines", [SRC_FILE, SRC_ROW, *PO_SHEET])
CONSOLIDATION_MAP = Layout(
    "consolidation_map", [ROW_ID, GROUP_KEY, CONSOLIDATED_NUMBER]
)
PORTAL_ECHO = Layout(
    "portal_echo", [INVOICE_NUMBER, ("received_at", "timestamp_ntz", "Received")]
)
INVOICE_FILES = Layout(
    "invoice_files", [FILE_PATH, MODIFIED_AT, ("file_text", "string", "Text")]
)
PO_WORKBOOKS = Layout(
    "po_workbooks", [FILE_PATH, MODIFIED_AT, ("file_bytes", "binary", "Bytes")]
)
SITE_WORKBOOKS = Layout("site_workbooks", PO_WORKBOOKS)

# Outputs.

TYPED_INVOICES = Layout("typed invoices", [*INVOICE, EXPORTED_AT])
QUARANTINE = Layout(
    "quarantine",
    [
        *RAW_INVOICES,
        BROKEN_RECORD,
        ("malformed_columns", "array<string>", "Malformed Columns"),
    ],
)
PREPARED = Layout("prepared invoices", [*INVOICE, SITE_TYPE, BILLING_SITE])
POOLED_TOTALS = Layout(
    "pooled site totals",
    [
        SITE,
        PO_NUMBER,
        BILLING_SITE,
        INVOICE_COUNT,
        SITE_TOTAL,
        ("partner_site", "string", "Partner Site"),
        ("partner_total", TOTAL_TYPE, "Partner Total"),
        POOLED_TOTAL,
    ],
)
PO_LINES = Layout(
    "PO lines", [SRC_FILE, SRC_ROW, PO_NUMBER, PO_LINE, SITE_NAME, SITE_KEY, AVAILABLE]
)
COMBINED_PO_LINES = Layout(
    "combined PO lines", [*PO_SHEET, PO_NUMBER, AVAILABLE, SITE_NAME]
)
LOAD_MANIFEST = Layout(
    "PO load manifest",
    [
        FILE_PATH,
        PO_NUMBER,
        ("loaded", "boolean", "Loaded"),
        LINE_COUNT,
        ("error", "string", "Error"),
    ],
)
BALANCES = Layout(
    "balances",
    [
        SITE,
        PO_NUMBER,
        BILLING_SITE,
        INVOICE_COUNT,
        SITE_TOTAL,
        POOLED_TOTAL,
        AVAILABLE,
        WITHIN_BUDGET,
    ],
)
CHECKED = Layout(
    "checked invoices",
    [
        *PREPARED,
        INVOICE_COUNT,
        SITE_TOTAL,
        POOLED_TOTAL,
        AVAILABLE,
        ACCEPTED,
        GROUP_KEY,
    ],
)
REFUSED = Layout("funding exceptions", CHECKED.without("group_key"))
CONSOLIDATION_PLAN = Layout(
    "consolidation plan",
    [
        INTERNAL_ID,
        SITE_CODE,
        PO_NUMBER,
        GROUP_KEY,
        DOCUMENT_NUMBER,
        SUBTOTAL,
        INVOICE_TOTAL,
        BILLING_SITE,
        ("row_count", "bigint", "Row Count"),
    ],
)
CONSOLIDATION_TOTALS = Layout(
    "consolidation totals",
    [
        SITE_CODE,
        PO_NUMBER,
        GROUP_KEY,
        GROUP_TOTAL,
        ("subtotal", TOTAL_TYPE, "Subtotal"),
    ],
)
GROUPS = Layout(
    "rolled-up invoices",
    [
        SITE,
        PO_NUMBER,
        GROUP_KEY,
        BILLING_SITE,
        ("member_count", "bigint", "Members"),
        ("subtotal", TOTAL_TYPE, "Subtotal"),
        ("tax_amount", TOTAL_TYPE, "Tax Amount"),
        GROUP_TOTAL,
        DOCUMENT_NUMBER,
        DESCRIPTION,
        BILLING_GROUP,
        ("invoice_day", "date", "Date"),
        ("start_day", "date", "Contract Start"),
        ("end_day", "date", "Contract End"),
        CONSOLIDATED_NUMBER,
    ],
)
STORED_GROUPS = Layout(
    "groups",
    [
        *GROUPS.without("document_number", "billing_group"),
        ("has_number", "boolean", "Has Number"),
        INVOICE_NUMBER,
    ],
)
# An uploaded invoice number may concatenate all member numbers, so each member stores only its hash.
UPLOAD_MEMBERS = Layout(
    "upload members",
    [
        INTERNAL_ID,
        DOCUMENT_NUMBER,
        SITE,
        PO_NUMBER,
        INVOICE_TOTAL,
        ("number_digest", "string", "Invoice Number SHA-256"),
    ],
)
EXCEPTIONS = Layout(
    "exception report",
    [
        ("grain", "string", "Grain"),
        ("reason", "string", "Reason"),
        INTERNAL_ID,
        SITE,
        PO_NUMBER,
        DOCUMENT_NUMBER,
        DESCRIPTION,
        GROUP_TOTAL,
    ],
)
TRACKING = Layout(
    "tracking records",
    [
        ("source_number", "string", "Source Invoice Number"),
        ("invoice_sent", "string", "Invoice Sent"),
        ("invoice_sent_date", "string", "Invoice Sent Date"),
        ("portal_invoice_number", "string", "Portal Invoice Number"),
    ],
)
RECONCILIATION = Layout(
    "reconciliation",
    [
        ("uploaded_count", "bigint", "Uploaded"),
        ("portal_count", "bigint", "In Portal"),
        ("missing_count", "bigint", "Missing"),
        ("extra_count", "bigint", "Extra"),
        ("invoices_match", "boolean", "Invoices Match"),
    ],
)
ROW_REPORT = Layout(
    "row report",
    [
        ("step_no", "int", "Step Number"),
        ("step", "string", "Step"),
        ("rows_in", "bigint", "Rows In"),
        ("rows_kept", "bigint", "Rows Kept"),
        ("rows_dropped", "bigint", "Rows Dropped"),
    ],
)

# The portal's purchase order request template, in template column order.
PO_REQUESTS = Layout(
    "PO request list",
    [
        ("item", "string", "Item"),
        ("location_number", "string", "Location Number"),
        PO_NUMBER,
        ("current_quarter_po", "string", "Current Quarter PO"),
        ("po_line", "string", "PO Line"),
        ("po_available_amount", "string", "PO Available Amount"),
        DESCRIPTION,
        ("line_description", "string", "Line Description"),
    ],
)

# The portal's upload template, in template column order.
UPLOAD = Layout(
    "upload",
    [
        ("sequence_number", "bigint", "Sequence Number"),
        INVOICE_NUMBER,
        ("invoice_description", "string", "Invoice Description"),
        ("invoice_date", "string", "Invoice Date"),
        ("service_start", "string", "Service Period Start Date"),
        ("service_end", "string", "Service Period End Date"),
        ("date_of_supply", "string", "Date of Supply"),
        ("invoice_currency", "string", "Invoice Currency"),
        ("invoice_amount", TOTAL_TYPE, "Invoice Amount"),
        ("bill_to_entity_name", "string", "Bill to Entity Name"),
        ("bill_to_country", "string", "Bill To Address Country/Region Code"),
        ("ship_to_country", "string", "Ship To Address Country/Region Code"),
        ("payee_country", "string", "Payee Address Country/Region Code"),
        ("payee_entity_name", "string", "Payee Entity Name"),
        ("invoice_type", "string", "Invoice Type"),
        ("reference_invoice_number", "string", "Reference Invoice Number"),
        ("line_type", "string", "Line Type"),
        ("line_category", "string", "Line Category"),
        ("po_number", "string", "PO Number"),
        ("line_description", "string", "Line Description"),
        ("po_line_number", "bigint", "PO Line Number"),
        ("vendor_part_number", "string", "Vendor Part Number"),
        ("invoiced_quantity", "bigint", "Invoiced Quantity"),
        ("unit_of_measure", "string", "Unit of Measure"),
        ("unit_price", TOTAL_TYPE, "Unit Price"),
        ("line_net_amount", TOTAL_TYPE, "Line Net Amount"),
        ("line_tax_percentage", TOTAL_TYPE, "Line Tax Percentage"),
        ("line_tax_amount", TOTAL_TYPE, "Line Tax Amount"),
        ("is_tax_applicable", "string", "Is Tax Applicable"),
        ("first_attachment_name", "string", "First Attachment Name"),
        ("first_attachment_description", "string", "First Attachment Description"),
        ("second_attachment_name", "string", "Second Attachment Name"),
        ("second_attachment_description", "string", "Second Attachment Description"),
        ("third_attachment_name", "string", "Third Attachment Name"),
        ("third_attachment_description", "string", "Third Attachment Description"),
    ],
)

# The stored upload also includes the site, which is used as a sort tiebreaker.
STORED_UPLOAD = Layout("upload", [*UPLOAD, SITE])

# Tables read from or written to files with headers, keyed by the table name used in settings.
TABLES_WITH_HEADERS = {
    "invoices": RAW_INVOICES,
    "site_master": SITE_MASTER,
    "site_aliases": SITE_ALIASES,
    "consolidation_map": CONSOLIDATION_MAP,
    "portal_echo": PORTAL_ECHO,
    "prepared": PREPARED,
    "pooled": POOLED_TOTALS,
    "requests": PO_REQUESTS,
    "combined_lines": COMBINED_PO_LINES,
    "balances": BALANCES,
    "accepted": CHECKED,
    "refused": REFUSED,
    "plan": CONSOLIDATION_PLAN,
    "plan_totals": CONSOLIDATION_TOTALS,
    "exceptions": EXCEPTIONS,
    "upload": UPLOAD,
    "tracking": TRACKING,
}
