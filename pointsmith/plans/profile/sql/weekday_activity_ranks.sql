SELECT customer_id, weekday_code, count(*) AS transactions,
    rank() OVER (PARTITION BY customer_id ORDER BY -count(*), weekday_code NULLS FIRST)
        AS activity_rank
FROM transactions WHERE age <= 28 GROUP BY customer_id, weekday_code
