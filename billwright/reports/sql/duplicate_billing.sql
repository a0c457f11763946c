-- The same work and amount under several ids.
-- uses: normalize_invoices
SELECT site, po_number, contract_start::DATE AS start_day, contract_end::DATE AS end_day,
    translate(trim(description, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS service,
    total, count(DISTINCT internal_id) AS invoice_count,
    min(internal_id) AS first_id, max(internal_id) AS last_id,
    (total::DECIMAL(28, 2) * (invoice_count - 1))::DECIMAL(28, 2) AS excess_total
FROM normalize_invoices
WHERE total > 0
    AND COLUMNS(['site', 'po_number', 'contract_start', 'contract_end', 'description']) IS NOT NULL
GROUP BY site, po_number, start_day, end_day, service, total
HAVING invoice_count >= 2
