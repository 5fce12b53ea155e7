WITH frames AS ($profile_windows),
leaders AS (
    SELECT window_name, customer_id, product_name
    FROM product_rows JOIN frames ON days IS NULL OR age <= days
    WHERE customer_id IS NOT NULL
    GROUP BY window_name, customer_id, product_name
    QUALIFY rank() OVER (PARTITION BY window_name, customer_id ORDER BY count(*) DESC) = 1
),
verdicts AS (
    SELECT window_name, count(*) AS leading_names, count(product_name) AS named
    FROM leaders GROUP BY window_name, customer_id
),
everyone AS (SELECT count(DISTINCT customer_id) FROM transactions)
SELECT window_name, (FROM everyone) AS customers, (FROM everyone) - count(leading_names) AS idle,
    count(*) FILTER (leading_names > 1) AS tied,
    count(*) FILTER (leading_names = 1 AND named = 0) AS nameless,
    count(*) FILTER (leading_names = 1 AND named = 1) AS clear_winner
FROM frames LEFT JOIN verdicts USING (window_name) GROUP BY window_name
