-- What became of every exported row.
-- uses: parsed_invoices, tested_invoices, checked_invoices, roll_up_invoices
WITH refused AS (SELECT * FROM checked_invoices WHERE NOT accepted),
judged AS (
    SELECT i.internal_id, i.exported_at,
        coalesce(g.consolidated_number, g.document_number) AS invoice_number,
        CASE
            WHEN tests_passed = 0 THEN 'date_window'
            WHEN tests_passed = 1 THEN 'contract_month'
            WHEN tests_passed = 2 THEN 'parent_account'
            WHEN tests_passed = 3 THEN 'unknown_site'
            WHEN i.po_number IS NULL THEN 'no_po'
            WHEN EXISTS (FROM refused r WHERE r.site = i.site AND r.po_number = i.po_number)
                THEN 'unfunded'
            WHEN i.internal_id IN (SELECT internal_id FROM refused) THEN 'id_refused'
            WHEN g.invoice_day IS NULL THEN 'date_conflict'
            WHEN invoice_number IS NULL THEN 'no_number'
            ELSE 'uploaded'
        END AS outcome
    FROM tested_invoices i
    LEFT JOIN roll_up_invoices g ON g.site = i.site AND g.po_number = i.po_number
)
SELECT internal_id, exported_at, outcome,
    CASE WHEN outcome = 'uploaded' THEN invoice_number END AS portal_invoice_number
FROM judged
UNION ALL
SELECT internal_id, exported_at, 'malformed', NULL FROM parsed_invoices WHERE len(malformed) > 0
