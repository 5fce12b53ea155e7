WITH members AS (
    SELECT customer_id, date_trunc('month', registered_day)::DATE AS cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-06-01')))
            AS months_since
    FROM customers
)
SELECT cohort_month, months_since, count(DISTINCT members.customer_id) AS cohort_size,
    count(DISTINCT history.customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM members LEFT JOIN history ON history.customer_id = members.customer_id
    AND month = cohort_month + to_months(months_since::INTEGER)
GROUP BY cohort_month, months_since
