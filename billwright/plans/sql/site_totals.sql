-- The prepared billing by site and purchase order.
-- uses: prepare_invoices
SELECT site, po_number, billing_site, count(*) AS invoice_count,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS site_total
FROM prepare_invoices
WHERE po_number IS NOT NULL
GROUP BY ALL
