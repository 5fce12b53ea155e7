WITH holders AS (
    SELECT sum(points) AS balance, ceil(
        100 * row_number() OVER (ORDER BY sum(points) DESC, customer_id) / count(*) OVER ()
    )::BIGINT AS band
    FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(points) > 0
)
SELECT band, count(*) AS holders, min(balance)::BIGINT AS min_balance,
    sum(balance)::BIGINT AS points,
    sum(sum(balance)) OVER (ORDER BY band) / sum(sum(balance)) OVER () AS cumulative_share
FROM holders GROUP BY band
