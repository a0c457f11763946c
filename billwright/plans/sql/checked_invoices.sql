-- The prepared invoices with their balance and verdict.
-- uses: prepare_invoices, po_balances
SELECT i.*, b.site_total, b.pooled_total, b.available,
    i.po_number IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM po_balances short
        WHERE short.po_number = i.po_number AND short.site[1:4] = i.site[1:4]
            AND NOT short.within_budget
    ) AS accepted
FROM prepare_invoices i
LEFT JOIN po_balances b ON b.site = i.site AND b.po_number = i.po_number
