WITH months AS ($reporting_months),
accounts AS (
    SELECT month_start, customer_id, sum(points) AS balance,
        sum(points) FILTER (month IS DISTINCT FROM month_start) AS brought_forward,
        sum(points) FILTER (month = month_start AND points > 0) AS credits,
        sum(points) FILTER (month = month_start AND points < 0) AS debits
    FROM months JOIN transactions ON month IS NULL OR month <= month_start
    WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT month_start, coalesce(sum(brought_forward), 0)::BIGINT AS opening,
    coalesce(sum(credits), 0)::BIGINT AS earned, coalesce(sum(debits), 0)::BIGINT AS spent,
    coalesce(sum(balance), 0)::BIGINT AS closing, count(*) FILTER (balance > 0) AS holders,
    sum(greatest(balance, 0))::BIGINT AS owed, sum(least(balance, 0))::BIGINT AS overdrawn
FROM months LEFT JOIN accounts USING (month_start) GROUP BY month_start
