-- The keys that a lookup repeats.
WITH entries(lookup, lookup_key, entry, row_id) AS (
    SELECT 'site_master', site, site_type, row_id FROM site_master
    UNION ALL SELECT 'site_aliases', site, partner_site, row_id FROM site_aliases
    UNION ALL SELECT 'consolidation_map', group_key, consolidated_number, row_id
        FROM consolidation_map WHERE consolidated_number IS NOT NULL
)
SELECT lookup, lookup_key, count(*) AS row_count, count(DISTINCT [entry]) AS value_count,
    min(row_id) AS kept_row_id, first(entry ORDER BY row_id) AS kept_value
FROM entries
WHERE lookup_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
