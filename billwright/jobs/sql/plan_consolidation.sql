-- The accepted invoices that share their site and purchase order.
-- uses: checked_invoices
SELECT DISTINCT internal_id, site, po_number, site || ' - ' || po_number AS group_key,
    document_number, subtotal, total, billing_site,
    count(*) OVER (PARTITION BY site, po_number) AS row_count
FROM checked_invoices
WHERE accepted
QUALIFY row_count > 1
