SELECT DISTINCT customer_id, product_id
FROM product_rows WHERE starts_with(category, 'item_') AND customer_id IS NOT NULL
