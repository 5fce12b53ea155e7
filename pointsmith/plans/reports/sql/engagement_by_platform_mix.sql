WITH activity AS (
    SELECT customer_id, count(*) AS made, count(*) FILTER (age <= 28) / count(*) AS engagement
    FROM transactions GROUP BY customer_id
),
mixes AS (SELECT customer_id, coalesce(COLUMNS('^fl_') = 1, false)::INTEGER FROM customers)
SELECT COLUMNS('^fl_'), count(*) AS customers, count(made) AS active_life,
    count(*) FILTER (engagement > 0) AS active_d28, avg(coalesce(made, 0)) AS mean_tx_life,
    avg(engagement) AS mean_engagement
FROM mixes LEFT JOIN activity USING (customer_id) GROUP BY ALL
