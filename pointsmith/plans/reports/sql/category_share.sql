SELECT category, count(*) AS uses, count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER () AS share
FROM product_rows GROUP BY category
