-- The accepted invoices that are alone in their group.
-- uses: checked_invoices
SELECT site, po_number, internal_id, document_number, subtotal, total
FROM checked_invoices
WHERE accepted
QUALIFY count(*) OVER (PARTITION BY site, po_number) = 1
