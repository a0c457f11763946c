-- The rows left after each step.
-- uses: tested_invoices, checked_invoices
WITH kept(step_no, step, rows_kept) AS (
    SELECT 0, 'exported', count(*) FROM invoices
    UNION ALL SELECT 1, 'typed', count(*) FROM tested_invoices
    UNION ALL SELECT 2, 'date_window', count(*) FROM tested_invoices WHERE tests_passed >= 1
    UNION ALL SELECT 3, 'contract_month', count(*) FROM tested_invoices WHERE tests_passed >= 2
    UNION ALL SELECT 4, 'parent_account', count(*) FROM tested_invoices WHERE tests_passed >= 3
    UNION ALL SELECT 5, 'known_site', count(*) FROM tested_invoices WHERE tests_passed = 4
    UNION ALL SELECT 6, 'funded', count(*) FROM checked_invoices WHERE accepted
)
SELECT this.step_no, this.step, earlier.rows_kept AS rows_in, this.rows_kept,
    earlier.rows_kept - this.rows_kept AS rows_dropped
FROM kept this
JOIN kept earlier ON earlier.step_no = this.step_no - 1
