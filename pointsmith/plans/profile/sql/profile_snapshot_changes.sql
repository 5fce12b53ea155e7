WITH log AS (
    FROM history
    JOIN (VALUES (DATE '2025-06-23'), (DATE '2025-06-30')) dates(as_of_date) ON day <= as_of_date
),
log_products AS ($product_names_of_lines),
registry AS (FROM customers),
texts AS (
    SELECT as_of_date, customer_id, tx_life::VARCHAR AS tx_life, tx_d28::VARCHAR AS tx_d28,
        points_balance::VARCHAR AS points_balance, top_product_d28, top_weekday_d28, top_period_d28
    FROM ($profile_of_log)
),
attributes AS (
    FROM texts UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        tx_life, tx_d28, points_balance, top_product_d28, top_weekday_d28, top_period_d28
    ))
)
SELECT customer_id, attribute, earlier.value AS old_value, later.value AS new_value,
    earlier.as_of_date IS NULL AS is_new
FROM (FROM attributes WHERE as_of_date = DATE '2025-06-30') later
LEFT JOIN (FROM attributes WHERE as_of_date = DATE '2025-06-23') earlier
    USING (customer_id, attribute)
WHERE is_new OR old_value IS DISTINCT FROM new_value
