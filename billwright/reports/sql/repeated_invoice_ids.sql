-- The ids on more than one row.
SELECT internal_id, count(*) AS row_count, count(DISTINCT i) AS distinct_rows,
    count(DISTINCT [document_number, invoice_date, contract_start, contract_end, subtotal,
        tax_amount, total, parent_account, site, billing_group, po_number, description])
        AS version_count,
    min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM invoices i
GROUP BY internal_id
HAVING count(*) > 1
