-- The purchase orders and sites on at least one row in 200.
SELECT key_name, key_value, count(*) AS row_estimate
FROM (SELECT po_number, site FROM invoices) UNPIVOT (key_value FOR key_name IN (po_number, site))
WHERE key_value NOT IN ('', 'nan', 'NaN')
GROUP BY key_name, key_value
HAVING count(*) * 200 >= (SELECT count(*) FROM invoices)
