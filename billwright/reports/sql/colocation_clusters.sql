-- The lowest site that each site can reach.
WITH RECURSIVE links(a, b) AS (
    SELECT site, partner_site FROM site_aliases UNION SELECT partner_site, site FROM site_aliases
),
reachable(site, reached) AS (
    SELECT site, site FROM (SELECT site FROM site_master UNION SELECT a FROM links)
    WHERE site IS NOT NULL
    UNION
    SELECT site, b FROM reachable JOIN links ON a = reached
)
SELECT site, min(reached) AS cluster_site, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reachable
GROUP BY site
