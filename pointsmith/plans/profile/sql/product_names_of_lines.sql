SELECT transaction_id, product_name, NULL::VARCHAR AS category
FROM lines LEFT JOIN products USING (product_id)
