SELECT customer_id, registered_day, registered_at,
    (DATE '2025-06-30' - registered_day) + 0.75::DOUBLE AS tenure_days,
    coalesce(COLUMNS('^fl_'), 0)
FROM customers
