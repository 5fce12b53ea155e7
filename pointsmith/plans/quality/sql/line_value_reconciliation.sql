SELECT transaction_id, points, count(*) AS line_count,
    count(*) - count(*) FILTER (isfinite(quantity * unit_value)) AS unpriced_lines,
    coalesce(sum(quantity * unit_value) FILTER (isfinite(quantity * unit_value)), 0) AS line_total,
    CASE WHEN points IS NULL THEN 'no_points' WHEN unpriced_lines > 0 THEN 'unpriced'
        WHEN abs(points - line_total) > 0.005 THEN 'mismatch' END AS reason
FROM transactions JOIN lines USING (transaction_id)
GROUP BY transaction_id, points HAVING reason IS NOT NULL
