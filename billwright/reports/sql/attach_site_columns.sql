-- Every exported row with both site lookups.
-- uses: first_master_rows, first_alias_rows
SELECT internal_id, i.site, m.site AS master_site, site_type AS master_site_type,
    district AS master_district, partner_site AS alias_partner_site,
    coalesce(partner_site, i.site, 'AAAA') AS billing_site, billing_site[1:4] AS billing_key
FROM invoices i
LEFT JOIN first_master_rows m ON m.site = i.site
LEFT JOIN first_alias_rows a ON a.site = i.site
