SELECT customer_id,
    coalesce(COLUMNS('^(tx|points_in|points_out)_'), 0),
    days_since_last,
    CASE WHEN profile.tx_life IS NULL THEN 0 ELSE points_balance END AS points_balance,
    (DATE '2025-06-30' - registered_day) + 0.75::DOUBLE AS tenure_days,
    COLUMNS('^top_(product|category)_'),
    coalesce(top_weekday_d28, 'N/A') AS top_weekday_d28,
    coalesce(top_period_d28, 'Sem Informação') AS top_period_d28,
    engagement_d28_life
FROM customers LEFT JOIN ($customer_profile_with_categories) profile USING (customer_id)
