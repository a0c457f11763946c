-- Accepted and refused billing with subtotals.
-- uses: checked_invoices, first_master_rows
SELECT (3 - grouping(district) - grouping(i.site_type) - grouping(billing_group))::INT AS depth,
    district, i.site_type, billing_group,
    count(*) AS invoice_count, count(DISTINCT site) AS site_count,
    coalesce(sum(total) FILTER (accepted), 0)::DECIMAL(28, 2) AS accepted_total,
    coalesce(sum(total) FILTER (NOT accepted), 0)::DECIMAL(28, 2) AS refused_total
FROM checked_invoices i
JOIN first_master_rows USING (site)
GROUP BY ROLLUP (district, i.site_type, billing_group)
