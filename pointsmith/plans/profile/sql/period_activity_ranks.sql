SELECT customer_id, day_period, count(*) AS transactions,
    rank() OVER (PARTITION BY customer_id ORDER BY -count(*), day_period) AS activity_rank
FROM transactions WHERE age <= 28 GROUP BY customer_id, day_period
