-- The purchase orders by how much they lack.
-- uses: po_balances
SELECT po_number,
    count(available) AS short_sites,
    coalesce(sum(pooled_total - available), 0)::DECIMAL(28, 2) AS shortfall,
    count(*) - count(available) AS unmatched_sites,
    coalesce(sum(site_total) FILTER (available IS NULL), 0)::DECIMAL(28, 2) AS unmatched_total,
    row_number() OVER (ORDER BY shortfall DESC, unmatched_total DESC, po_number) AS position
FROM po_balances
WHERE NOT within_budget
GROUP BY po_number
