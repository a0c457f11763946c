-- The site totals of a run on the 15th of every month.
-- uses: normalize_invoices, first_alias_rows
WITH dated AS (
    SELECT *, date_trunc('month', contract_start)::DATE AS billing_month,
        billing_month + INTERVAL '1 month 14 days' AS run_date
    FROM normalize_invoices
    WHERE site IN (SELECT site FROM site_master)
)
SELECT billing_month, site, po_number, coalesce(partner_site, site) AS billing_site,
    count(*) AS invoice_count, coalesce(sum(total), 0)::DECIMAL(28, 2) AS site_total
FROM dated
LEFT JOIN first_alias_rows USING (site)
WHERE invoice_date BETWEEN run_date - INTERVAL 28 DAY AND run_date
    AND contract_start::DATE = billing_month AND contract_end::DATE = last_day(billing_month)
    AND regexp_matches(parent_account, 'P100|P200') AND po_number IS NOT NULL
GROUP BY ALL
