WITH used AS (
    SELECT credit_id AS transaction_id, sum(points) AS spent
    FROM ($points_fifo_allocation) GROUP BY credit_id
)
SELECT date_trunc('month', moment)::DATE AS earned_month, sum(points)::BIGINT AS earned,
    sum(points - coalesce(spent, 0))::BIGINT AS unspent,
    count(DISTINCT customer_id) FILTER (points > coalesce(spent, 0)) AS holders
FROM transactions LEFT JOIN used USING (transaction_id)
WHERE customer_id IS NOT NULL AND points > 0 GROUP BY ALL
