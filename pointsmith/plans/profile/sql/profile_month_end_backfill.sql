WITH month_ends AS (SELECT last_day(month_start) AS as_of_date FROM ($reporting_months)),
log AS (FROM transactions JOIN month_ends ON day <= as_of_date),
log_products AS ($product_names_of_lines),
registry AS (FROM customers)
SELECT COLUMNS(lambda name: name NOT LIKE 'top_category%') FROM ($profile_of_log)
