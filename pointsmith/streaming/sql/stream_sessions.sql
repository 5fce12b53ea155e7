WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY customer_id ORDER BY moment)
        + INTERVAL 1800 SECOND AS after_pause
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY moment) AS pauses
    FROM marked
)
SELECT customer_id, min(moment) AS session_start, max(moment) AS session_end,
    count(*) AS transactions, coalesce(sum(points), 0)::BIGINT AS points
FROM numbered GROUP BY customer_id, pauses
