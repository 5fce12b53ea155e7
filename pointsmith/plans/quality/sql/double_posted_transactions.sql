SELECT transaction_id, min(transaction_id) OVER posting AS original_id, customer_id, points,
    count(*) OVER posting AS postings
FROM timed WINDOW posting AS (PARTITION BY customer_id, points, source_system, created_text)
QUALIFY transaction_id > original_id
