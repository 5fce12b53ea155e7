WITH outcomes AS (
    SELECT transaction_id,
        CASE WHEN line_id IS NULL THEN 'no_line'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'matched'
            WHEN product_id <> '' THEN 'unknown_id' ELSE 'empty_id' END AS outcome
    FROM product_rows
)
SELECT outcome, count(transaction_id) AS row_count,
    row_count / nullif(sum(row_count) OVER (), 0) AS share
FROM unnest(['no_line', 'matched', 'empty_id', 'unknown_id']) names(outcome)
LEFT JOIN outcomes USING (outcome)
GROUP BY outcome
