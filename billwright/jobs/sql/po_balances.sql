-- Each pooled total against every pairing of an own line with a line of its billing site.
-- uses: pooled_site_totals, parse_po_lines
WITH candidates AS (
    SELECT t.*, coalesce(own.available, partner.available) AS candidate
    FROM pooled_site_totals t
    LEFT JOIN parse_po_lines own ON own.po_number = t.po_number AND own.site_key = t.site[1:4]
    LEFT JOIN parse_po_lines partner
        ON partner.po_number = t.po_number AND partner.site_key = t.billing_site[1:4]
)
SELECT site, po_number, billing_site, site_total, pooled_total,
    CASE WHEN count(candidate) = count(*) THEN min(candidate) END AS available,
    bool_and(coalesce(pooled_total <= candidate, false)) AS within_budget
FROM candidates
GROUP BY site, po_number, billing_site, site_total, pooled_total
