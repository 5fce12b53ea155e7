WITH lifetimes AS (
    SELECT max(day) - min(day) AS lifetime_days, max(day) < DATE '2025-06-03' AS gone
    FROM history GROUP BY customer_id
),
steps AS (
    SELECT lifetime_days,
        (SELECT count(*) FROM lifetimes longer WHERE longer.lifetime_days >= lifetimes.lifetime_days)
            AS at_risk,
        count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM lifetimes GROUP BY lifetime_days
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM steps
