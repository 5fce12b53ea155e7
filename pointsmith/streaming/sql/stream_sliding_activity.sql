SELECT window_end, source_system, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers, sum(greatest(points, 0))::BIGINT AS points_in,
    sum(least(points, 0))::BIGINT AS points_out
FROM (SELECT *, day + unnest(range(7))::INTEGER AS window_end FROM transactions)
WHERE day IS NOT NULL GROUP BY ALL
