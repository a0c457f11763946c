-- Each total with the largest total that bills through its site, if the site bills elsewhere.
-- uses: site_totals
SELECT own.site, own.po_number, own.billing_site, own.site_total,
    other.site AS partner_site, other.site_total AS partner_total,
    (own.site_total + coalesce(other.site_total, 0))::DECIMAL(28, 2) AS pooled_total
FROM site_totals own
LEFT JOIN site_totals other
    ON other.po_number = own.po_number
    AND other.billing_site = nullif(own.site, own.billing_site)
QUALIFY row_number()
    OVER (PARTITION BY own.site, own.po_number ORDER BY other.site_total DESC, other.site) = 1
