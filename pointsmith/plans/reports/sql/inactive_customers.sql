SELECT customer_id, stored_points, registered_day,
    (DATE '2025-06-30' - registered_day) + 0.75::DOUBLE AS tenure_days
FROM customers ANTI JOIN transactions USING (customer_id)
