SELECT transaction_id, customer_id, points, day AS created_day, moment AS created_at,
    age AS age_days, hour(moment) AS hour_of_day, weekday_code, day_period
FROM transactions
