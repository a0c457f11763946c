-- Each version of an invoice once.
-- uses: normalize_invoices
SELECT DISTINCT * EXCLUDE (exported_at) FROM normalize_invoices
