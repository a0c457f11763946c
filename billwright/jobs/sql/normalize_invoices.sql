-- The well-formed rows of the export, typed.
-- uses: parsed_invoices
SELECT internal_id,
    CASE WHEN document_number NOT IN ('', 'nan', 'NaN') THEN document_number END AS document_number,
    dates[1] AS invoice_date, dates[2] AS contract_start, dates[3] AS contract_end,
    amounts[1] AS subtotal, amounts[2] AS tax_amount, amounts[3] AS total,
    CASE WHEN parent_account NOT IN ('', 'nan', 'NaN') THEN parent_account END AS parent_account,
    CASE WHEN site NOT IN ('', 'nan', 'NaN') THEN site END AS site,
    CASE WHEN billing_group NOT IN ('', 'nan', 'NaN') THEN billing_group END AS billing_group,
    CASE WHEN po_number NOT IN ('', 'nan', 'NaN') THEN po_number END AS po_number,
    CASE WHEN description NOT IN ('', 'nan', 'NaN') THEN description END AS description,
    exported_at
FROM parsed_invoices
WHERE len(malformed) = 0
