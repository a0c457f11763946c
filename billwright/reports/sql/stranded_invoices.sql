-- The ids of which no version is taken by the run on the 15th of the following month.
-- uses: normalize_invoices
WITH versions AS (
    SELECT *, date_trunc('month', contract_start)::DATE AS first_day,
        (first_day + INTERVAL '1 month 14 days')::DATE AS run_date,
        CASE
            WHEN (contract_start::DATE = first_day AND contract_end::DATE = last_day(first_day))
                IS NOT TRUE THEN 'not_a_whole_month'
            WHEN (invoice_date BETWEEN run_date - INTERVAL 28 DAY AND run_date::TIMESTAMP)
                IS NOT TRUE THEN 'dated_outside_window'
        END AS reason
    FROM normalize_invoices
    WHERE regexp_matches(parent_account, 'P100|P200') AND site IN (SELECT site FROM site_master)
)
SELECT internal_id, document_number, site, po_number, total, run_date, reason
FROM versions
WHERE internal_id NOT IN (SELECT internal_id FROM versions WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY internal_id ORDER BY exported_at DESC, document_number DESC,
    site DESC, po_number DESC, total DESC, run_date DESC, reason DESC) = 1
