-- The month's invoices with their site data.
-- uses: tested_invoices, first_master_rows, first_alias_rows
SELECT i.* EXCLUDE (exported_at, tests_passed)
        REPLACE (coalesce(billing_group, site_type) AS billing_group),
    site_type,
    coalesce(partner_site, i.site) AS billing_site
FROM tested_invoices i
JOIN first_master_rows m ON m.site = i.site
LEFT JOIN first_alias_rows a ON a.site = i.site
WHERE tests_passed = 4
