-- Every unbilled month listed, then gathered into runs.
-- uses: normalize_invoices
WITH billed AS (
    SELECT site, po_number, date_trunc('month', contract_start)::DATE AS first_day
    FROM normalize_invoices
    WHERE site IS NOT NULL AND po_number IS NOT NULL AND total > 0 AND contract_start < '2024-03-01'
),
unbilled AS (
    SELECT site, po_number,
        unnest(generate_series(min(first_day), DATE '2024-02-01', INTERVAL 1 MONTH))::DATE AS missed
    FROM billed
    GROUP BY site, po_number
    EXCEPT FROM billed
),
runs AS (
    SELECT *, 12 * year(missed) + month(missed)
        - row_number() OVER (PARTITION BY site, po_number ORDER BY missed) AS run
    FROM unbilled
)
SELECT site, po_number, min(missed) AS gap_start, max(missed) AS gap_end, count(*)::INT AS months,
    max(missed) = '2024-02-01' AS still_open
FROM runs
GROUP BY site, po_number, run
