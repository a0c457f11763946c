-- Amounts that do not add up and unusual rates, rounded half to even in hundredths of a percent.
-- uses: normalize_invoices
WITH rated AS (
    SELECT *,
        (total::DECIMAL(28, 2) - subtotal - tax_amount)::DECIMAL(28, 2) AS sum_gap,
        (abs(tax_amount)::DECIMAL(28, 2) * 100)::HUGEINT * 10000 AS dividend,
        nullif((abs(subtotal)::DECIMAL(28, 2) * 100)::HUGEINT, 0) AS divisor,
        dividend // divisor AS whole,
        whole + (2 * (dividend % divisor) + whole % 2 > divisor)::INT AS hundredths,
        (sign(tax_amount) * sign(subtotal) * hundredths::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
            AS tax_percentage
    FROM normalize_invoices
),
usual AS (
    SELECT site, tax_percentage AS usual_percentage
    FROM rated
    WHERE tax_percentage IS NOT NULL
    GROUP BY site, tax_percentage
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, tax_percentage) = 1
)
SELECT internal_id, site, subtotal, tax_amount, total, sum_gap, tax_percentage, usual_percentage
FROM rated
LEFT JOIN usual USING (site)
WHERE sum_gap <> 0 OR abs(tax_percentage - usual_percentage) > 0.10
