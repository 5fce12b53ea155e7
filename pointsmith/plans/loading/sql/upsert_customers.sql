SELECT DISTINCT ON (customer_id) * EXCLUDE (registered_day, registered_at, updated_at)
FROM customer_versions ORDER BY updated_at DESC NULLS LAST, delivery_id DESC NULLS LAST
