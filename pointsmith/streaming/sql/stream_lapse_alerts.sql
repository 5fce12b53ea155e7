SELECT customer_id, day AS last_active, day + 28 AS alert_date,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_on
FROM history GROUP BY customer_id, day
QUALIFY alert_date <= DATE '2025-06-30' AND (returned_on IS NULL OR returned_on > alert_date)
