-- The verdict on every prepared invoice.
-- uses: checked_invoices
SELECT internal_id, document_number, site, po_number, billing_site, total,
    site_total, pooled_total, available, accepted,
    CASE WHEN accepted THEN site || ' - ' || po_number END AS group_key
FROM checked_invoices
