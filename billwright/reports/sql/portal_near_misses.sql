-- The missing numbers that the portal has in another spelling.
-- uses: portal_differences
WITH coded AS (
    SELECT *,
        translate(trim(invoice_number, ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM portal_differences
)
SELECT missing.invoice_number, missing.amount, min(extra.invoice_number) AS portal_number,
    count(*) AS spelling_count
FROM coded missing
JOIN coded extra USING (code)
WHERE missing.side = 'upload_only' AND extra.side = 'portal_only'
GROUP BY ALL
