-- Every document, marked as sent on the run date if a tracking record names it.
-- uses: normalize_invoices, tracking_records
SELECT document_number, min(invoice_sent) AS invoice_sent,
    CASE WHEN count(source_number) > 0 THEN DATE '2024-03-15' END AS sent_date,
    min(portal_invoice_number) AS portal_invoice_number
FROM normalize_invoices
LEFT JOIN tracking_records ON source_number = document_number
WHERE document_number IS NOT NULL
GROUP BY document_number
