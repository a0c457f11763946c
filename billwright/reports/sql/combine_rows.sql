-- Every month rolled up with equal amounts shown once.
-- uses: normalize_invoices
SELECT site, po_number, date_trunc('month', contract_start)::DATE AS contract_month,
    count(*) AS row_count,
    if(count(DISTINCT subtotal) = 1, max(subtotal), sum(subtotal))::DECIMAL(28, 2) AS subtotal,
    if(count(DISTINCT tax_amount) = 1, max(tax_amount), sum(tax_amount))::DECIMAL(28, 2)
        AS tax_amount,
    if(count(DISTINCT total) = 1, max(total), sum(total))::DECIMAL(28, 2) AS total,
    sum(i.total)::DECIMAL(28, 2) AS full_total,
    string_agg(DISTINCT description, ' + ' ORDER BY description) AS description,
    string_agg(DISTINCT billing_group, ' + ' ORDER BY billing_group) AS billing_group,
    string_agg(DISTINCT parent_account, ' + ' ORDER BY parent_account) AS parent_account
FROM normalize_invoices i
WHERE site IS NOT NULL AND po_number IS NOT NULL AND contract_start IS NOT NULL
GROUP BY site, po_number, contract_month
