-- A run stopped in stage 4 keeps its first three stages and redoes the rest.
-- uses: monthly_billing_run
SELECT *, CASE WHEN stage <= 3 THEN 1 ELSE 2 END AS attempt FROM monthly_billing_run
