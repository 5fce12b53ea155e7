WITH log AS (
    SELECT DATE '2025-07-14' AS as_of_date, *
    FROM ($merge_transaction_changes) LEFT JOIN readings ON text = created_text
),
log_products AS (
    SELECT transaction_id, product_name, NULL::VARCHAR AS category
    FROM (
        SELECT transaction_id, product_id
        FROM lines ANTI JOIN deciding_changes ON idtransacao = transaction_id
        UNION ALL
        SELECT idtransacao, unnest(linhas).idproduto FROM deciding_changes
    )
    LEFT JOIN products USING (product_id)
),
registry AS (
    SELECT customer_id, day AS registered_day
    FROM ($upsert_customers) LEFT JOIN readings ON text = created_text
)
SELECT COLUMNS(lambda name: name <> 'as_of_date' AND name NOT LIKE 'top_category%')
FROM ($profile_of_log)
