-- Each source invoice with the number that it was uploaded under.
-- uses: billable_invoices, submitted_groups
SELECT DISTINCT coalesce(m.document_number, invoice_number) AS source_number,
    'Portal Auto Invoice' AS invoice_sent, '03/15/2024' AS invoice_sent_date,
    invoice_number AS portal_invoice_number
FROM submitted_groups
JOIN billable_invoices m USING (site, po_number)
