WITH log AS (SELECT DATE '2025-06-30' AS as_of_date, * FROM transactions),
log_products AS (FROM lines LEFT JOIN products USING (product_id)),
registry AS (FROM customers)
SELECT * EXCLUDE (as_of_date) REPLACE (replace(top_weekday_d28, '-1', 'N/A') AS top_weekday_d28)
FROM ($profile_of_log)
