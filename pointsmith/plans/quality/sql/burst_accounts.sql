WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY customer_id ORDER BY moment RANGE INTERVAL 59 SECOND PRECEDING
    ) AS in_minute
    FROM timed
)
SELECT customer_id, max(in_minute) AS peak_load,
    first(moment ORDER BY in_minute DESC, moment) AS peak_at, count(*) AS burst_transactions,
    sum(greatest(points, 0))::BIGINT AS burst_points
FROM loads WHERE in_minute >= 10 GROUP BY customer_id
