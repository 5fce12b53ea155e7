SELECT rank() OVER (ORDER BY -count(*), product_name NULLS FIRST, category NULLS FIRST)
        AS product_rank,
    product_name, category, count(*) AS uses, count(DISTINCT transaction_id) AS transactions
FROM transactions JOIN lines USING (transaction_id) JOIN products USING (product_id)
GROUP BY product_name, category QUALIFY product_rank <= 10
