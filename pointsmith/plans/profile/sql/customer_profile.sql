WITH log AS (SELECT DATE '2025-06-30' AS as_of_date, * FROM transactions),
log_products AS ($product_names_of_lines),
registry AS (FROM customers)
SELECT COLUMNS(lambda name: name <> 'as_of_date' AND name NOT LIKE 'top_category%')
FROM ($profile_of_log)
