-- One request per purchase order.
-- uses: prepare_invoices
SELECT NULL::VARCHAR AS item,
    first(billing_site ORDER BY internal_id, billing_site) AS location_number,
    po_number,
    NULL::VARCHAR AS current_quarter_po, NULL::VARCHAR AS po_line,
    NULL::VARCHAR AS po_available_amount, NULL::VARCHAR AS description,
    NULL::VARCHAR AS line_description
FROM prepare_invoices
GROUP BY po_number
