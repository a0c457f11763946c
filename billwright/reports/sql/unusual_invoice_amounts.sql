-- The charges above five times the lower median of their peers.
-- uses: normalize_invoices
SELECT internal_id, site, description, total,
    count(*) OVER peers AS peer_count, quantile_disc(total, 0.5) OVER peers AS median_total,
    total::DOUBLE / median_total::DOUBLE AS ratio
FROM normalize_invoices
WHERE site IS NOT NULL AND description IS NOT NULL AND total > 0
WINDOW peers AS (PARTITION BY site, description)
QUALIFY peer_count >= 5 AND total > 5 * median_total::DECIMAL(28, 2)
