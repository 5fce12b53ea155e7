SELECT customer_id, count(*) AS tx_d28
FROM transactions WHERE customer_id IS NOT NULL AND age <= 28 GROUP BY customer_id
