SELECT registered, active, registered - active AS inactive,
    (registered - active) / nullif(registered, 0) AS inactive_share,
    in_log - active AS unregistered, anonymous_transactions
FROM (
    SELECT (SELECT count(*) FROM customers) AS registered,
        (SELECT count(*) FROM customers SEMI JOIN transactions USING (customer_id)) AS active,
        count(DISTINCT customer_id) AS in_log,
        count(*) - count(customer_id) AS anonymous_transactions
    FROM transactions
)
