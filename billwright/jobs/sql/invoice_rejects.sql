-- One row per malformed date or amount.
-- uses: parsed_invoices
SELECT internal_id, exported_at, column_name, raw_value
FROM parsed_invoices
UNPIVOT (raw_value FOR column_name IN
    (invoice_date, contract_start, contract_end, subtotal, tax_amount, total))
WHERE list_contains(malformed, column_name)
