-- Each walk taken one hop at a time, until it has no next site or the next one was seen before.
-- uses: first_alias_rows
WITH RECURSIVE steps AS (SELECT site, nullif(partner_site, site) AS next FROM first_alias_rows),
walks(site, seen, next) AS (
    SELECT site, [site], next FROM steps
    UNION ALL
    SELECT w.site, list_append(w.seen, w.next), s.next
    FROM walks w
    LEFT JOIN steps s ON s.site = w.next
    WHERE NOT list_contains(w.seen, w.next)
)
SELECT site,
    if(next IS NULL, seen[-1], list_min(seen[list_position(seen, next):])) AS final_site,
    list_position(seen, final_site)::BIGINT - 1 AS hops,
    next IS NOT NULL AS loops
FROM walks
WHERE next IS NULL OR list_contains(seen, next)
