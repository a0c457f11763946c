-- The balances that accepted sites exceed together.
-- uses: checked_invoices, parse_po_lines
WITH balances AS (
    SELECT po_number, site_key, min(available) AS available
    FROM parse_po_lines WHERE available IS NOT NULL GROUP BY ALL
),
draws AS (
    SELECT DISTINCT site, po_number, site_total,
        CASE WHEN EXISTS (
            FROM balances b WHERE b.po_number = i.po_number AND b.site_key = i.site[1:4]
        ) THEN site[1:4] ELSE billing_site[1:4] END AS site_key
    FROM checked_invoices i
    WHERE accepted
)
SELECT po_number, site_key, count(*) AS site_count, sum(site_total)::DECIMAL(28, 2) AS drawn_total,
    available, (drawn_total - available)::DECIMAL(28, 2) AS overdraw
FROM draws
JOIN balances USING (po_number, site_key)
GROUP BY po_number, site_key, available
HAVING site_count >= 2 AND overdraw > 0
