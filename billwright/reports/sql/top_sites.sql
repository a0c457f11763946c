-- The ten largest sites of each month and billing group.
-- uses: normalize_invoices
WITH totals AS (
    SELECT date_trunc('month', contract_start)::DATE AS contract_month, billing_group, site,
        sum(total)::DECIMAL(28, 2) AS site_total
    FROM normalize_invoices
    WHERE site IS NOT NULL AND contract_start IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
)
SELECT contract_month, billing_group, (row_number() OVER league)::INT AS position, site, site_total
FROM totals
WINDOW league AS (PARTITION BY contract_month, billing_group ORDER BY site_total DESC, site)
QUALIFY position <= 10
