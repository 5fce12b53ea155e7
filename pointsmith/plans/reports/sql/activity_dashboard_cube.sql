SELECT grouping(month, source_system, weekday_code, day_period) AS rolled_up,
    month AS month_start, source_system, weekday_code, day_period, count(*) AS transactions,
    count(DISTINCT customer_id) AS customers, sum(greatest(points, 0))::BIGINT AS points_in,
    sum(least(points, 0))::BIGINT AS points_out
FROM transactions GROUP BY CUBE (month, source_system, weekday_code, day_period) HAVING count(*) > 0
