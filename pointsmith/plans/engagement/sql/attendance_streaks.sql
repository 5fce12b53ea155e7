WITH attended AS (
    SELECT customer_id, day,
        day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS anchor
    FROM product_rows
    WHERE category = 'assiduidade' AND customer_id IS NOT NULL AND day <= DATE '2025-06-30'
    GROUP BY customer_id, day
),
streaks AS (
    SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days
    FROM attended GROUP BY customer_id, anchor
)
SELECT customer_id, sum(days)::BIGINT AS days_attended, count(*) AS streaks,
    max(days) AS longest_streak, first(first_day ORDER BY days DESC, first_day) AS longest_start,
    coalesce(max(days) FILTER (last_day >= DATE '2025-06-29'), 0) AS current_streak
FROM streaks GROUP BY customer_id
