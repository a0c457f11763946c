-- The billing that fails only for its site.
-- uses: tested_invoices
SELECT site, count(*) AS invoice_count, count(DISTINCT po_number) AS po_count,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS dropped_total
FROM tested_invoices
WHERE tests_passed = 3
GROUP BY site
