SELECT line_id, transaction_id, customer_id, points, product_name, category
FROM product_rows WHERE starts_with(category, 'item_') AND points >= 0
