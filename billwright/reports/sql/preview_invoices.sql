-- The first five invoices that pass the date tests.
-- uses: tested_invoices
SELECT (row_number() OVER in_order)::INT AS position, internal_id, invoice_date, site, total
FROM tested_invoices
WHERE tests_passed >= 2
WINDOW in_order AS (ORDER BY internal_id, invoice_date, site NULLS LAST, total NULLS LAST)
QUALIFY position <= 5
