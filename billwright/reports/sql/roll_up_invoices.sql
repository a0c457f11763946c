-- One invoice per site and purchase order.
-- uses: billable_invoices, first_issued_numbers
WITH rolled AS (
    SELECT site, po_number, site || ' - ' || po_number AS group_key, billing_site,
        count(*) AS member_count,
        sum(subtotal)::DECIMAL(28, 2) AS subtotal,
        sum(tax_amount)::DECIMAL(28, 2) AS tax_amount,
        sum(total)::DECIMAL(28, 2) AS total,
        string_agg(DISTINCT document_number, ' + ' ORDER BY document_number) AS document_number,
        string_agg(DISTINCT description, ' + ' ORDER BY description) AS description,
        string_agg(DISTINCT billing_group, ' + ' ORDER BY billing_group) AS billing_group,
        if(count(DISTINCT invoice_date::DATE) = 1, min(invoice_date)::DATE, NULL) AS invoice_day,
        if(count(DISTINCT contract_start::DATE) = 1, min(contract_start)::DATE, NULL) AS start_day,
        if(count(DISTINCT contract_end::DATE) = 1, min(contract_end)::DATE, NULL) AS end_day
    FROM billable_invoices
    GROUP BY site, po_number, billing_site
)
SELECT rolled.*, consolidated_number
FROM rolled
LEFT JOIN first_issued_numbers USING (group_key)
