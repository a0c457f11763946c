-- Every exported row with its dates and amounts read, and the names of the cells that could not be.
WITH cells AS (
    SELECT *,
        list_transform([invoice_date, contract_start, contract_end, subtotal, tax_amount, total],
            lambda cell: CASE WHEN cell NOT IN ('', 'nan', 'NaN') THEN trim(cell, ' ') END) AS texts
    FROM invoices
),
converted AS (
    SELECT *,
        list_transform(texts[1:3], lambda cell: CASE
            WHEN regexp_full_match(cell,
                    '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)( \d\d?:\d\d(:\d\d)?)?')
                AND NOT contains(cell, '0000')
            THEN try_strptime(cell, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
                                     '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
        END) AS dates,
        texts[4:6]
            .list_transform(lambda cell: CASE
                WHEN contains(cell, '(') THEN '-' || translate(cell, '$,()', '')
                ELSE translate(cell, '$,', '')
            END)
            .list_transform(lambda cell: CASE
                WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN try_cast(cell AS DECIMAL(38, 2))
            END)
            .list_transform(lambda amount: try_cast(amount AS DECIMAL(18, 2))) AS amounts
    FROM cells
)
SELECT *,
    list_filter(
        ['invoice_date', 'contract_start', 'contract_end', 'subtotal', 'tax_amount', 'total'],
        lambda name, place: texts[place] IS NOT NULL
            AND if(place <= 3, dates[place] IS NULL, amounts[place - 3] IS NULL)) AS malformed
FROM converted
