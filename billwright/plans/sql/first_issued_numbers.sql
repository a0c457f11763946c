-- The topmost consolidated number of each group key.
SELECT group_key, consolidated_number FROM consolidation_map
WHERE consolidated_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY group_key ORDER BY row_id) = 1
