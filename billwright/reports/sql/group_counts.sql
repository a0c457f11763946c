-- The site and purchase order pairs by size.
SELECT site, po_number, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, site, po_number) AS position
FROM invoices
WHERE site NOT IN ('', 'nan', 'NaN') AND po_number NOT IN ('', 'nan', 'NaN')
GROUP BY site, po_number
