SELECT transaction_id, customer_id, moment AS created_at,
    row_number() OVER account AS entry_number, coalesce(points, 0) AS points,
    coalesce(sum(points) OVER account, 0)::BIGINT AS balance_after,
    coalesce(points, 0) < 0 AND balance_after < 0 AS overdrawn
FROM transactions WHERE customer_id IS NOT NULL
WINDOW account AS (PARTITION BY customer_id ORDER BY moment NULLS FIRST, transaction_id)
