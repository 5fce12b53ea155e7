WITH of_transactions AS (
    SELECT count(*) AS checked,
        count(*) FILTER (made.customer_id IS NULL) AS tx_null_customer,
        count(made.customer_id) - count(customers.customer_id) AS tx_unknown_customer,
        count(*) FILTER (points IS NULL) AS tx_null_points,
        count(*) FILTER (day IS NULL) AS tx_no_day,
        count(day) - count(moment) AS tx_day_without_time,
        count(*) FILTER (day > DATE '2025-06-30') AS tx_future,
        count(*) FILTER (day < registered_day) AS tx_before_registration,
        count(*) - count(*) FILTER (source_system IN ('twitch', 'cursos')) AS tx_bad_source
    FROM transactions made LEFT JOIN customers ON made.customer_id = customers.customer_id
),
of_lines AS (
    SELECT count(*) AS checked,
        count(*) - count(idtransacao) AS line_unknown_transaction,
        count(*) - count(idproduto) AS line_unknown_product
    FROM lines
    LEFT JOIN transacoes ON idtransacao = transaction_id
    LEFT JOIN produtos ON idproduto = product_id
),
of_customers AS (
    SELECT count(*) AS checked,
        count(*) - (SELECT count(*) FROM customers WHERE COLUMNS('^fl_') IN (0, 1))
            AS customer_bad_flag
    FROM customers
)
SELECT name AS check_name, checked, value AS violations
FROM (
    UNPIVOT (FROM of_transactions UNION ALL BY NAME FROM of_lines UNION ALL BY NAME FROM of_customers)
    ON COLUMNS(* EXCLUDE checked)
)
