-- The export in upload order.
WITH numbered AS (
    SELECT internal_id, document_number,
        CASE WHEN po_number NOT IN ('', 'nan', 'NaN') THEN po_number END AS po,
        row_number() OVER (ORDER BY document_number, po DESC NULLS LAST, internal_id) AS position
    FROM invoices
    WHERE document_number NOT IN ('', 'nan', 'NaN')
)
SELECT position, internal_id, document_number, po AS po_number,
    lag(document_number) OVER (ORDER BY position) AS previous_number,
    dense_rank() OVER (ORDER BY document_number) AS sequence_number
FROM numbered
