-- The invoice numbers that only one side has.
-- uses: build_upload
SELECT invoice_number, 'upload_only' AS side, count(*) AS row_count,
    sum(invoice_amount)::DECIMAL(28, 2) AS amount
FROM build_upload
ANTI JOIN portal_echo USING (invoice_number)
GROUP BY invoice_number
UNION ALL
SELECT invoice_number, 'portal_only', count(*), NULL
FROM portal_echo
ANTI JOIN build_upload USING (invoice_number)
WHERE invoice_number IS NOT NULL
GROUP BY invoice_number
