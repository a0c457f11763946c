-- The portal's receipts for each expected number.
-- uses: prepare_invoices, first_issued_numbers
WITH expected AS (
    SELECT coalesce(consolidated_number, document_number) AS expected_number,
        count(DISTINCT internal_id) AS invoice_count
    FROM prepare_invoices
    LEFT JOIN first_issued_numbers ON group_key = site || ' - ' || po_number
    WHERE po_number IS NOT NULL
    GROUP BY ALL
)
SELECT expected_number, invoice_count, count(invoice_number) AS receipt_count,
    min(received_at) AS first_received_at
FROM expected
LEFT JOIN portal_echo ON invoice_number = expected_number
WHERE expected_number IS NOT NULL
GROUP BY ALL
