WITH days AS (
    SELECT day AS report_date, count(*) FILTER (side = 'before') AS tx_before,
        count(*) FILTER (side = 'after') AS tx_after
    FROM (
        SELECT day, 'before' AS side FROM transactions
        UNION ALL
        SELECT day, 'after' FROM ($merge_transaction_changes) JOIN readings ON text = created_text
    )
    WHERE day IS NOT NULL GROUP BY day
)
SELECT *, (sum(tx_before) OVER (ORDER BY report_date))::BIGINT AS cumulative_before,
    (sum(tx_after) OVER (ORDER BY report_date))::BIGINT AS cumulative_after
FROM days QUALIFY tx_before <> tx_after OR cumulative_before <> cumulative_after
