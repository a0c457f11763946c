-- Groups without a number, numbers on several groups, and numbers without billing.
-- uses: roll_up_invoices, first_issued_numbers, site_totals
SELECT 'no_number' AS problem, group_key, consolidated_number, member_count
FROM roll_up_invoices
WHERE consolidated_number IS NULL AND member_count > 1
UNION ALL
SELECT 'shared_number', group_key, consolidated_number, member_count
FROM roll_up_invoices
QUALIFY count(consolidated_number) OVER (PARTITION BY consolidated_number) > 1
UNION ALL
SELECT 'stale_key', group_key, consolidated_number, NULL
FROM first_issued_numbers
WHERE group_key NOT IN (SELECT site || ' - ' || po_number FROM site_totals)
