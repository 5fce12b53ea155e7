WITH months AS ($reporting_months),
standings AS (
    SELECT month_start, customer_id, bool_or(month = month_start) AS now,
        bool_or(month = month_start - INTERVAL 1 MONTH) AS last_month,
        bool_or(month < month_start) AS ever_before
    FROM months JOIN history ON month <= month_start GROUP BY ALL
)
SELECT month_start, count(*) FILTER (now) AS active,
    count(*) FILTER (now AND NOT ever_before) AS first_time,
    count(*) FILTER (now AND last_month) AS retained,
    count(*) FILTER (now AND ever_before AND NOT last_month) AS returned,
    count(*) FILTER (last_month AND NOT now) AS lapsed
FROM months LEFT JOIN standings USING (month_start) GROUP BY month_start
