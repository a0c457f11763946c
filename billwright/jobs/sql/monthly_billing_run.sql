-- The rows and the amount of each main output of a run.
-- uses: prepare_invoices, pooled_site_totals, po_request_list, parse_po_lines, po_balances
-- uses: check_funds, plan_consolidation, consolidation_totals, exception_report, build_upload
-- uses: tracking_records, reconcile_upload
WITH with_amount(output_name, stage, row_count, amount) AS (
    SELECT 'prepare_invoices', 1, count(*), sum(total) FROM prepare_invoices
    UNION ALL SELECT 'pooled_site_totals', 1, count(*), sum(site_total) FROM pooled_site_totals
    UNION ALL SELECT 'parse_po_lines', 2, count(*), sum(available) FROM parse_po_lines
    UNION ALL SELECT 'po_balances', 3, count(*), sum(pooled_total) FROM po_balances
    UNION ALL SELECT 'accepted', 3, count(*), sum(total) FROM check_funds WHERE accepted
    UNION ALL SELECT 'plan_consolidation', 4, count(*), sum(total) FROM plan_consolidation
    UNION ALL SELECT 'consolidation_totals', 4, count(*), sum(total) FROM consolidation_totals
    UNION ALL SELECT 'exception_report', 5, count(*), sum(total) FROM exception_report
    UNION ALL SELECT 'build_upload', 5, count(*), sum(invoice_amount) FROM build_upload
)
SELECT * REPLACE (coalesce(amount, 0)::DECIMAL(28, 2) AS amount) FROM with_amount
UNION ALL SELECT 'po_request_list', 1, count(*), NULL FROM po_request_list
UNION ALL SELECT 'tracking_records', 6, count(*), NULL FROM tracking_records
UNION ALL SELECT 'reconcile_upload', 6, count(*), NULL FROM reconcile_upload
