-- Each purchase order's balance against its billing.
-- uses: parse_po_lines, prepare_invoices
WITH funds AS (
    SELECT po_number, count(*) AS n, sum(available) AS amount FROM parse_po_lines GROUP BY 1
),
billed AS (SELECT po_number, count(*) AS n, sum(total) AS amount FROM prepare_invoices GROUP BY 1)
SELECT po_number,
    coalesce(funds.n, 0) AS line_count, funds.amount::DECIMAL(28, 2) AS available_total,
    coalesce(billed.n, 0) AS invoice_count,
    coalesce(billed.amount, 0)::DECIMAL(28, 2) AS billed_total,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN invoice_count = 0 THEN 'idle' ELSE 'billed' END
        AS status,
    billed_total::DOUBLE / nullif(available_total, 0)::DOUBLE AS utilization
FROM funds
FULL JOIN billed USING (po_number)
WHERE po_number IS NOT NULL
