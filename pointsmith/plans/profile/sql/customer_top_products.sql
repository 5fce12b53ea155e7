SELECT DISTINCT ON (customer_id, window_name) customer_id, window_name, product_name,
    count(*) AS uses, count(*) / sum(count(*)) OVER (PARTITION BY customer_id, window_name) AS share
FROM product_rows JOIN ($profile_windows) ON days IS NULL OR age <= days
WHERE customer_id IS NOT NULL
GROUP BY customer_id, window_name, product_name
ORDER BY uses DESC, product_name NULLS FIRST
