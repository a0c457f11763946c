-- Each campus's billing against all its lines on the purchase order.
-- uses: colocation_clusters, prepare_invoices, parse_po_lines
WITH billed AS (
    SELECT cluster_site, po_number, count(DISTINCT site) AS site_count,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS billed_total
    FROM prepare_invoices
    JOIN colocation_clusters USING (site)
    WHERE po_number IS NOT NULL
    GROUP BY ALL
),
funds AS (
    SELECT cluster_site, po_number, sum(available)::DECIMAL(28, 2) AS available_total
    FROM parse_po_lines
    JOIN (SELECT DISTINCT cluster_site, site[1:4] AS site_key FROM colocation_clusters)
        USING (site_key)
    GROUP BY ALL
)
SELECT billed.*, available_total, coalesce(billed_total <= available_total, false) AS within_budget
FROM billed
LEFT JOIN funds USING (cluster_site, po_number)
