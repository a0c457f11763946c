-- The portal's form. The tax rate is rounded half to even in whole hundredths of a percent.
-- uses: submitted_groups, parse_po_lines
WITH lines AS (
    SELECT *,
        site || ' ' || description || ' ' || strftime(start_day, '%m/%d') || '-'
            || strftime(end_day, '%m/%d') AS label,
        coalesce(
            (SELECT min(po_line) FROM parse_po_lines l
                WHERE l.po_number = g.po_number AND l.site_key = g.site[1:4]),
            (SELECT min(po_line) FROM parse_po_lines l
                WHERE l.po_number = g.po_number AND l.site_key = g.billing_site[1:4])
        ) AS po_line,
        (abs(tax_amount) * 100)::HUGEINT * 10000 AS dividend,
        nullif((abs(subtotal) * 100)::HUGEINT, 0) AS divisor,
        dividend // divisor AS whole,
        whole + (2 * (dividend % divisor) + whole % 2 > divisor)::INT AS hundredths
    FROM submitted_groups g
)
SELECT dense_rank() OVER (ORDER BY invoice_number) AS sequence_number,
    invoice_number,
    label AS invoice_description,
    strftime(invoice_day, '%m/%d/%Y') AS invoice_date,
    strftime(start_day, '%m/%d/%Y') AS service_start,
    strftime(end_day, '%m/%d/%Y') AS service_end,
    NULL::VARCHAR AS date_of_supply,
    'USD' AS invoice_currency,
    nullif(total, 0) AS invoice_amount,
    'Example Customer' AS bill_to_entity_name,
    'US' AS bill_to_country, 'US' AS ship_to_country, 'US' AS payee_country,
    'Example Services' AS payee_entity_name,
    'Standard' AS invoice_type,
    NULL::VARCHAR AS reference_invoice_number,
    'ITEM' AS line_type, 'item_code' AS line_category,
    po_number,
    label AS line_description,
    nullif(po_line, 0) AS po_line_number,
    NULL::VARCHAR AS vendor_part_number,
    1::BIGINT AS invoiced_quantity, 'EACH' AS unit_of_measure,
    nullif(subtotal, 0) AS unit_price, nullif(subtotal, 0) AS line_net_amount,
    nullif(sign(tax_amount) * sign(subtotal) * hundredths::DECIMAL(30, 0) * 0.01, 0)::DECIMAL(28, 2)
        AS line_tax_percentage,
    nullif(tax_amount, 0) AS line_tax_amount,
    CASE WHEN tax_amount = 0 THEN 'NO' ELSE 'YES' END AS is_tax_applicable,
    NULL::VARCHAR AS first_attachment_name, NULL::VARCHAR AS first_attachment_description,
    NULL::VARCHAR AS second_attachment_name, NULL::VARCHAR AS second_attachment_description,
    NULL::VARCHAR AS third_attachment_name, NULL::VARCHAR AS third_attachment_description
FROM lines
