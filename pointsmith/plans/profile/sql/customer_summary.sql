SELECT COLUMNS('^(customer_id|tx_|days_since_last|points_|engagement)') FROM ($customer_profile)
