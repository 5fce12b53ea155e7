WITH measured AS (
    SELECT customer_id, DATE '2025-06-30' - max(day) AS recency_days, count(*) AS frequency,
        sum(greatest(points, 0))::BIGINT AS points_in
    FROM history GROUP BY customer_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY points_in) - 1) // count(*) OVER () AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM measured
