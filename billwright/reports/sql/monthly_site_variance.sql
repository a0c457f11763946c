-- Each site's months beside the month before.
-- uses: normalize_invoices
WITH months AS (
    SELECT site, date_trunc('month', contract_start)::DATE AS contract_month,
        coalesce(sum(total), 0)::DECIMAL(28, 2) AS month_total
    FROM normalize_invoices
    WHERE site IS NOT NULL AND contract_start IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.month_total AS previous_total,
    (this.month_total - previous_total)::DECIMAL(28, 2) AS change,
    change::DOUBLE / nullif(abs(previous_total), 0)::DOUBLE AS change_ratio
FROM months this
LEFT JOIN months earlier
    ON earlier.site = this.site AND earlier.contract_month + INTERVAL 1 MONTH = this.contract_month
