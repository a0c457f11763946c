-- The rolled-up invoices that are uploaded, with their invoice number.
-- uses: roll_up_invoices
SELECT *, coalesce(consolidated_number, document_number) AS invoice_number
FROM roll_up_invoices
WHERE invoice_day IS NOT NULL AND invoice_number IS NOT NULL
