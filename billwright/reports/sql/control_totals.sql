-- Where the prepared billing of each purchase order went.
-- uses: prepare_invoices, checked_invoices, roll_up_invoices, submitted_groups, build_upload
WITH amounts(po_number, kind, amount) AS (
    SELECT po_number, 'prepared', total FROM prepare_invoices
    UNION ALL
    SELECT po_number, 'repeated', total
    FROM (FROM prepare_invoices EXCEPT ALL SELECT DISTINCT * FROM prepare_invoices)
    UNION ALL
    SELECT po_number, 'refused', total
    FROM (SELECT DISTINCT * FROM prepare_invoices)
    WHERE internal_id IN (SELECT internal_id FROM checked_invoices WHERE NOT accepted)
    UNION ALL
    SELECT po_number, 'withheld', total
    FROM roll_up_invoices ANTI JOIN submitted_groups USING (site, po_number)
    UNION ALL
    SELECT po_number, 'uploaded', invoice_amount FROM build_upload
)
SELECT po_number,
    coalesce(sum(amount) FILTER (kind = 'prepared'), 0)::DECIMAL(28, 2) AS prepared_total,
    coalesce(sum(amount) FILTER (kind = 'repeated'), 0)::DECIMAL(28, 2) AS repeated_total,
    coalesce(sum(amount) FILTER (kind = 'refused'), 0)::DECIMAL(28, 2) AS refused_total,
    coalesce(sum(amount) FILTER (kind = 'withheld'), 0)::DECIMAL(28, 2) AS withheld_total,
    coalesce(sum(amount) FILTER (kind = 'uploaded'), 0)::DECIMAL(28, 2) AS uploaded_total
FROM amounts
GROUP BY po_number
