-- The profile per as-of date and customer, of:
--   log (as_of_date, transaction_id, customer_id, points, day, moment)
--   log_products (transaction_id, product_name, category)
--   registry (customer_id, registered_day)
WITH aged AS (
    SELECT *, (as_of_date - day) + 0.75::DOUBLE AS days_old FROM log
),
framed AS (
    SELECT *, unnest(['life'] || ['d' || n FOR n IN [56, 28, 14, 7] IF days_old <= n]) AS frame
    FROM aged
),
totals AS (
    SELECT as_of_date, customer_id, min(youngest) AS youngest,
        map(list(frame), list({'tx': tx, 'earned': earned, 'spent': spent, 'net': net})) AS per
    FROM (
        SELECT as_of_date, customer_id, frame, count(*) AS tx, min(days_old) AS youngest,
            sum(greatest(points, 0))::BIGINT AS earned, sum(least(points, 0))::BIGINT AS spent,
            sum(points)::BIGINT AS net
        FROM framed GROUP BY ALL
    )
    GROUP BY ALL
),
product_counts AS (
    SELECT as_of_date, customer_id, frame, product_name, category, count(*) AS uses
    FROM framed LEFT JOIN log_products USING (transaction_id) GROUP BY ALL
),
contenders AS (
    FROM product_counts
    UNION ALL BY NAME
    SELECT * EXCLUDE (frame, uses), unnest(['d56', 'd28', 'd14', 'd7']) AS frame, 0 AS uses
    FROM product_counts
    UNION ALL BY NAME
    SELECT as_of_date, customer_id, 'weekday' AS frame,
        dayofweek(moment)::VARCHAR AS product_name, count(*) AS uses
    FROM aged WHERE days_old <= 28 GROUP BY ALL
    UNION ALL BY NAME
    SELECT as_of_date, customer_id, 'period' AS frame,
        ($period_of_moment) AS product_name, count(*) AS uses
    FROM aged WHERE days_old <= 28 GROUP BY ALL
),
winners AS (
    SELECT as_of_date, customer_id, map(list(frame), list(product_name)) AS top,
        map(list(frame), list(category)) AS top_category
    FROM (
        SELECT DISTINCT ON (as_of_date, customer_id, frame) * FROM contenders
        ORDER BY uses DESC, product_name NULLS FIRST, category NULLS FIRST
    )
    GROUP BY ALL
)
SELECT as_of_date, customer_id,
    per['life'].tx AS tx_life,
    coalesce(per['d56'].tx, 0) AS tx_d56, coalesce(per['d28'].tx, 0) AS tx_d28,
    coalesce(per['d14'].tx, 0) AS tx_d14, coalesce(per['d7'].tx, 0) AS tx_d7,
    youngest AS days_since_last, per['life'].net AS points_balance,
    per['life'].earned AS points_in_life,
    coalesce(per['d56'].earned, 0) AS points_in_d56, coalesce(per['d28'].earned, 0) AS points_in_d28,
    coalesce(per['d14'].earned, 0) AS points_in_d14, coalesce(per['d7'].earned, 0) AS points_in_d7,
    per['life'].spent AS points_out_life,
    coalesce(per['d56'].spent, 0) AS points_out_d56, coalesce(per['d28'].spent, 0) AS points_out_d28,
    coalesce(per['d14'].spent, 0) AS points_out_d14, coalesce(per['d7'].spent, 0) AS points_out_d7,
    (as_of_date - registered_day) + 0.75::DOUBLE AS tenure_days,
    top['life'] AS top_product_life, top_category['life'] AS top_category_life,
    top['d56'] AS top_product_d56, top_category['d56'] AS top_category_d56,
    top['d28'] AS top_product_d28, top_category['d28'] AS top_category_d28,
    top['d14'] AS top_product_d14, top_category['d14'] AS top_category_d14,
    top['d7'] AS top_product_d7, top_category['d7'] AS top_category_d7,
    coalesce(top['weekday'], '-1') AS top_weekday_d28,
    coalesce(top['period'], 'Sem Informação') AS top_period_d28,
    tx_d28 / tx_life AS engagement_d28_life
FROM totals
LEFT JOIN winners USING (as_of_date, customer_id)
LEFT JOIN registry USING (customer_id)
