-- The topmost row of each site in the site master.
SELECT * FROM site_master
WHERE site IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site ORDER BY row_id) = 1
