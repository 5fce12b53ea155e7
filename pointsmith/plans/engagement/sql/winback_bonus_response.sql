WITH bonuses AS (
    SELECT DISTINCT transaction_id, customer_id, day, product_id
    FROM product_rows WHERE category = 'retorno'
),
ordinary AS (FROM history ANTI JOIN bonuses USING (transaction_id)),
measured AS (
    SELECT product_id, count(*) FILTER (ordinary.day < bonuses.day) AS earlier,
        count(*) FILTER (ordinary.day > bonuses.day) AS later,
        min(ordinary.day - bonuses.day) FILTER (ordinary.day > bonuses.day) AS wait
    FROM bonuses LEFT JOIN ordinary ON ordinary.customer_id = bonuses.customer_id
        AND ordinary.day BETWEEN bonuses.day - 28 AND bonuses.day + 28
    WHERE bonuses.customer_id IS NOT NULL AND bonuses.day <= DATE '2025-06-02'
    GROUP BY bonuses.transaction_id, product_id
)
SELECT product_id, count(*) AS bonuses, sum(earlier)::BIGINT AS tx_before,
    sum(later)::BIGINT AS tx_after, count(wait) AS responded,
    count(wait) / count(*) AS response_rate, avg(wait) AS mean_days_to_return
FROM measured GROUP BY product_id
