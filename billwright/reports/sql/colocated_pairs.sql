-- Each total with every total that bills through its site.
-- uses: site_totals
SELECT own.site, own.po_number, other.site AS partner_site, own.billing_site, own.site_total,
    other.site_total AS partner_total,
    CASE WHEN own.billing_site <> own.site AND other.site IS NOT NULL
        THEN own.site_total + other.site_total ELSE own.site_total END::DECIMAL(28, 2) AS pair_total
FROM site_totals own
LEFT JOIN site_totals other ON other.po_number = own.po_number AND other.billing_site = own.site
