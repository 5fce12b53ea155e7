WITH counts AS (
    SELECT customer_id, product_name, category, count(*) AS uses_life,
        count(*) FILTER (age <= 56) AS uses_d56, count(*) FILTER (age <= 28) AS uses_d28,
        count(*) FILTER (age <= 14) AS uses_d14, count(*) FILTER (age <= 7) AS uses_d7,
        dense_rank() OVER (ORDER BY product_name NULLS FIRST, category NULLS FIRST) AS tie_order
    FROM product_rows GROUP BY customer_id, product_name, category
)
SELECT * EXCLUDE (tie_order),
    rank() OVER (customer ORDER BY -uses_life, tie_order) AS rank_life,
    rank() OVER (customer ORDER BY -uses_d56, tie_order) AS rank_d56,
    rank() OVER (customer ORDER BY -uses_d28, tie_order) AS rank_d28,
    rank() OVER (customer ORDER BY -uses_d14, tie_order) AS rank_d14,
    rank() OVER (customer ORDER BY -uses_d7, tie_order) AS rank_d7
FROM counts WINDOW customer AS (PARTITION BY customer_id)
