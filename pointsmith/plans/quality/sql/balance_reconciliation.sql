SELECT customer_id, stored_points, coalesce(sum(points), 0)::BIGINT AS ledger_points,
    stored_points - ledger_points AS difference, count(transaction_id) AS transactions
FROM customers LEFT JOIN transactions USING (customer_id)
GROUP BY customer_id, stored_points HAVING stored_points IS DISTINCT FROM ledger_points
