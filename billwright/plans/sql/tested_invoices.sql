-- The typed invoices with how many of the four tests of stage 1 they pass before failing one.
-- uses: normalize_invoices
SELECT *,
    CASE
        WHEN (invoice_date BETWEEN TIMESTAMP '2024-02-16' AND TIMESTAMP '2024-03-15') IS NOT TRUE
            THEN 0
        WHEN (contract_start::DATE = '2024-02-01' AND contract_end::DATE = '2024-02-29') IS NOT TRUE
            THEN 1
        WHEN regexp_matches(parent_account, 'P100|P200') IS NOT TRUE THEN 2
        WHEN (site IN (SELECT site FROM site_master)) IS NOT TRUE THEN 3
        ELSE 4
    END AS tests_passed
FROM normalize_invoices
