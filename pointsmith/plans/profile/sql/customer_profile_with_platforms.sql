SELECT profile.*, coalesce(COLUMNS('^fl_'), 0)
FROM ($customer_profile_with_categories) profile LEFT JOIN customers USING (customer_id)
