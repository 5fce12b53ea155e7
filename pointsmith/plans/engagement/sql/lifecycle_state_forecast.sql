WITH RECURSIVE states AS (FROM unnest(['d7', 'd14', 'd28', 'd56', 'lapsed']) names(state)),
observed AS (
    SELECT customer_id, back, DATE '2025-06-30' - max(day) - 28 * back AS idle,
        CASE WHEN idle < 7 THEN 'd7' WHEN idle < 14 THEN 'd14' WHEN idle < 28 THEN 'd28'
            WHEN idle < 56 THEN 'd56' ELSE 'lapsed' END AS state
    FROM history JOIN range(14) checkpoints(back) ON DATE '2025-06-30' - day >= 28 * back
    GROUP BY customer_id, back
),
moves AS (
    SELECT earlier.state, later.state AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY earlier.state) AS chance
    FROM observed earlier
    JOIN observed later ON later.customer_id = earlier.customer_id AND later.back = earlier.back - 1
    GROUP BY earlier.state, later.state
),
projected AS (
    SELECT 0 AS step, state, count(*)::DOUBLE AS expected FROM observed WHERE back = 0 GROUP BY state
    UNION ALL
    SELECT step + 1, coalesce(target, state), sum(expected * coalesce(chance, 1))
    FROM projected LEFT JOIN moves USING (state) WHERE step < 13 GROUP BY ALL
)
SELECT step, state, coalesce(expected, 0) AS expected_customers
FROM (SELECT unnest(range(14)) AS step, state FROM states) LEFT JOIN projected USING (step, state)
