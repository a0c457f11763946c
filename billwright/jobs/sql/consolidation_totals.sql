-- The total of each group to consolidate.
-- uses: plan_consolidation
SELECT site, po_number, group_key,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS total,
    coalesce(sum(subtotal), 0)::DECIMAL(28, 2) AS subtotal
FROM plan_consolidation
GROUP BY ALL
