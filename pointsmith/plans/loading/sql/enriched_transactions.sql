SELECT transaction_id, line_id, customer_id, points, day AS created_day, product_id, quantity,
    product_name, category
FROM product_rows
