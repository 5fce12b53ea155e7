SELECT day AS report_date, count(*) AS transactions,
    (sum(count(*)) OVER (ORDER BY day))::BIGINT AS cumulative_transactions
FROM transactions WHERE day IS NOT NULL GROUP BY day
