-- Each credit with the latest charge that it reverses.
-- uses: normalize_invoices
SELECT credit.internal_id AS credit_id, credit.site, credit.po_number,
    credit.invoice_date AS credit_date, credit.total AS credit_total, charge_id, charge_date
FROM normalize_invoices credit
LEFT JOIN LATERAL (
    SELECT charge.internal_id AS charge_id, charge.invoice_date AS charge_date
    FROM normalize_invoices charge
    WHERE charge.site = credit.site AND charge.po_number = credit.po_number
        AND charge.total = -credit.total AND charge.invoice_date <= credit.invoice_date
    ORDER BY charge_date DESC, charge_id DESC
    LIMIT 1
) ON true
WHERE credit.total < 0
