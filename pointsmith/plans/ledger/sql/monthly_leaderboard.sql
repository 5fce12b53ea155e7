WITH places AS (
    SELECT month AS month_start, customer_id, sum(points)::BIGINT AS points_in,
        rank() OVER (PARTITION BY month ORDER BY sum(points) DESC) AS place
    FROM transactions WHERE customer_id IS NOT NULL AND day IS NOT NULL AND points > 0
    GROUP BY month, customer_id
)
SELECT places.*, earlier.place AS previous_place
FROM places LEFT JOIN places earlier ON earlier.customer_id = places.customer_id
    AND earlier.month_start = places.month_start - INTERVAL 1 MONTH
WHERE places.place <= 10
