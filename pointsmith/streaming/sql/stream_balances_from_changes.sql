SELECT customer_id, count(*) AS transactions, sum(points)::BIGINT AS points_balance
FROM ($merge_transaction_changes) WHERE customer_id IS NOT NULL GROUP BY customer_id
