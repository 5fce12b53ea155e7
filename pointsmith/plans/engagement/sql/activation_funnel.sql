WITH earners AS (
    SELECT customer_id, registered_day, (
        SELECT min(day) FROM history
        WHERE history.customer_id = customers.customer_id AND points > 0 AND day >= registered_day
    ) AS earned_on
    FROM customers WHERE registered_day <= DATE '2025-06-30'
),
returners AS (
    SELECT *, (
        SELECT min(day) FROM history
        WHERE history.customer_id = earners.customer_id AND points > 0 AND day > earned_on
    ) AS returned_on
    FROM earners
),
stages AS (
    SELECT *, (
        SELECT min(day) FROM history
        WHERE history.customer_id = returners.customer_id AND points < 0 AND day >= returned_on
    ) AS redeemed_on
    FROM returners
)
SELECT date_trunc('month', registered_day)::DATE AS cohort_month, count(*) AS registered,
    count(earned_on) AS earned, count(returned_on) AS returned, count(redeemed_on) AS redeemed,
    median(earned_on - registered_day) AS median_days_to_earn,
    median(redeemed_on - registered_day) AS median_days_to_redeem
FROM stages GROUP BY cohort_month
