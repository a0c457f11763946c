-- The stream ends with the balances of the batch job.
-- uses: site_totals, po_balances
SELECT site, po_number, invoice_count, b.site_total, pooled_total, available, within_budget
FROM po_balances b
JOIN site_totals USING (site, po_number)
