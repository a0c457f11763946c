-- The funding exceptions by cause and by the days they have left.
-- uses: checked_invoices
SELECT billing_group,
    CASE
        WHEN po_number IS NULL THEN 'no_po'
        WHEN available IS NULL THEN 'no_balance'
        WHEN pooled_total > available THEN 'over_balance'
        ELSE 'shared_key'
    END AS cause,
    (28 - (DATE '2024-03-15' - invoice_date::DATE))::INT AS days_left,
    count(*) AS invoice_count, coalesce(sum(total), 0)::DECIMAL(28, 2) AS refused_total
FROM checked_invoices
WHERE NOT accepted
GROUP BY ALL
