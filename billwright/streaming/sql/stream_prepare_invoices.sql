-- The stream ends with the rows of the batch job.
-- uses: prepare_invoices
SELECT * FROM prepare_invoices
