SELECT report_date,
    count(DISTINCT customer_id) FILTER (report_date = day) AS active_d1,
    count(DISTINCT customer_id) FILTER (report_date - day < 7) AS active_d7,
    count(DISTINCT customer_id) FILTER (report_date - day < 14) AS active_d14,
    count(DISTINCT customer_id) FILTER (report_date - day < 28) AS active_d28,
    count(DISTINCT customer_id) AS active_d56,
    active_d1 / nullif(active_d28, 0) AS stickiness
FROM (SELECT DATE '2024-01-01' + range::INTEGER AS report_date FROM range(547))
LEFT JOIN (SELECT DISTINCT customer_id, day FROM history)
    ON day BETWEEN report_date - 55 AND report_date
GROUP BY report_date
