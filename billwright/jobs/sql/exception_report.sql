-- Funding, date and keyword exceptions.
-- uses: checked_invoices, roll_up_invoices
SELECT 'invoice' AS grain, 'funding' AS reason, internal_id, site, po_number, document_number,
    description, total::DECIMAL(28, 2) AS total
FROM checked_invoices
WHERE NOT accepted
UNION ALL
SELECT 'group', 'dates', NULL, site, po_number, document_number, description, total
FROM roll_up_invoices
WHERE invoice_day IS NULL OR start_day IS NULL OR end_day IS NULL
UNION ALL
SELECT 'group', phrase, NULL, site, po_number, document_number, description, total
FROM roll_up_invoices, unnest(['parking lot', 'quarterly sweeping']) phrases(phrase)
WHERE contains(lower(regexp_replace(description, '[^[:ascii:]]', '?', 'g')), phrase)
