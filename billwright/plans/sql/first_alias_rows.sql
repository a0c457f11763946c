-- The topmost row of each site among the co-located sites.
SELECT * FROM site_aliases
WHERE site IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site ORDER BY row_id) = 1
