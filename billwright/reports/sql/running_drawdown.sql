-- Each balance drawn down in invoice order.
-- uses: checked_invoices
WITH drawn AS (
    SELECT internal_id, site, po_number, invoice_date, total, available,
        (sum(coalesce(total, 0)) OVER in_order)::DECIMAL(28, 2) AS running_total,
        (available - running_total)::DECIMAL(28, 2) AS remaining
    FROM checked_invoices
    WHERE po_number IS NOT NULL
    WINDOW in_order AS (PARTITION BY site, po_number ORDER BY invoice_date, internal_id)
)
SELECT *,
    bool_and(coalesce(remaining >= 0, false))
        OVER (PARTITION BY site, po_number ORDER BY invoice_date, internal_id) AS payable
FROM drawn
