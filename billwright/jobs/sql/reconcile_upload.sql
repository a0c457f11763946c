-- The uploaded numbers against the portal's.
-- uses: build_upload
WITH uploaded AS (SELECT DISTINCT invoice_number FROM build_upload),
held AS (SELECT DISTINCT invoice_number FROM portal_echo WHERE invoice_number IS NOT NULL),
counts AS (
    SELECT (SELECT count(*) FROM uploaded) AS uploaded_count,
        (SELECT count(*) FROM held) AS portal_count,
        (SELECT count(*) FROM (FROM uploaded EXCEPT FROM held)) AS missing_count,
        (SELECT count(*) FROM (FROM held EXCEPT FROM uploaded)) AS extra_count
)
SELECT *, missing_count = 0 AND extra_count = 0 AS invoices_match FROM counts
