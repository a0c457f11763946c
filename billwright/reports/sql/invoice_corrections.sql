-- The cells that differ between the first and the last row of each id.
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY internal_id ORDER BY exported_at, list_transform(
            [document_number, invoice_date, contract_start, contract_end, subtotal, tax_amount,
                total, parent_account, site, billing_group, po_number, description],
            lambda cell: coalesce('>' || cell, ''))) AS place
    FROM invoices
)
SELECT internal_id, column_name,
    first(cell ORDER BY place) AS first_text, last(cell ORDER BY place) AS latest_text,
    min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM numbered
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    document_number, invoice_date, contract_start, contract_end, subtotal, tax_amount,
    total, parent_account, site, billing_group, po_number, description))
GROUP BY internal_id, column_name
HAVING first_text IS DISTINCT FROM latest_text
