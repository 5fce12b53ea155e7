SELECT DISTINCT ON (customer_id) customer_id, product_name, category, count(*) AS uses,
    (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS total_uses
FROM transactions JOIN lines USING (transaction_id) JOIN products USING (product_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, product_name, category
ORDER BY uses DESC, product_name NULLS FIRST, category NULLS FIRST
