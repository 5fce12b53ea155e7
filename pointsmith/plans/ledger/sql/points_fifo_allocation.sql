WITH ranges AS (
    SELECT *, high - abs(points) AS low
    FROM (
        SELECT transaction_id, customer_id, points, moment::DATE AS day, sum(abs(points)) OVER (
            PARTITION BY customer_id, sign(points) ORDER BY moment NULLS FIRST, transaction_id
        ) AS high
        FROM transactions WHERE customer_id IS NOT NULL AND points <> 0
    )
),
paid AS (
    SELECT spent.transaction_id AS redemption_id, earned.transaction_id AS credit_id, customer_id,
        (least(spent.high, earned.high) - greatest(spent.low, earned.low))::BIGINT AS points,
        spent.day - earned.day AS days_held
    FROM ranges spent JOIN ranges earned USING (customer_id)
    WHERE spent.points < 0 AND earned.points > 0
        AND earned.low < spent.high AND spent.low < earned.high
)
FROM paid
UNION ALL
SELECT transaction_id, NULL, ranges.customer_id,
    (-ranges.points - coalesce(sum(paid.points), 0))::BIGINT AS unpaid, NULL
FROM ranges LEFT JOIN paid ON redemption_id = transaction_id
GROUP BY transaction_id, ranges.customer_id, ranges.points HAVING unpaid > 0
