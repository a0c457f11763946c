-- The distinct prepared invoices whose id was never refused.
-- uses: prepare_invoices, checked_invoices
SELECT DISTINCT * FROM prepare_invoices
WHERE internal_id NOT IN (SELECT internal_id FROM checked_invoices WHERE NOT accepted)
