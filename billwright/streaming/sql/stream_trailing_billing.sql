-- Every invoice counted on each run date whose window holds it.
-- uses: normalize_invoices
SELECT invoice_date::DATE + days::INT AS run_date, billing_group, count(*) AS invoice_count,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS window_total
FROM normalize_invoices, range(30) offsets(days)
WHERE invoice_date BETWEEN run_date - INTERVAL 28 DAY AND run_date::TIMESTAMP
GROUP BY ALL
