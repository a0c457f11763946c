-- Each line's purchase order, site and balance.
WITH pieces AS (
    SELECT *,
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS outer_space,
        regexp_replace(string_split(line_description, '-')[1], outer_space, '', 'g') AS lead_in,
        regexp_replace(string_split(lead_in, ' ')[1], outer_space, '', 'g') AS site_name,
        replace(regexp_extract(item_amount, 'Available: \$(\d[\d,]*(\.\d+)?)', 1), ',', '')
            AS digits
    FROM po_lines
    WHERE src_row > 1
)
SELECT src_file, src_row, regexp_replace(src_file, '\.[^.]*$', '') AS po_number, po_line,
    site_name, site_name[1:4] AS site_key,
    try_cast(try_cast(digits AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) AS available
FROM pieces
