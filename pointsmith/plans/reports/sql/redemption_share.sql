SELECT count(*) AS transactions, count(*) FILTER (points > 0) AS credits,
    count(*) FILTER (points < 0) AS redemptions,
    count(*) FILTER (coalesce(points, 0) = 0) AS neutral,
    redemptions / nullif(count(*), 0) AS redemption_share,
    coalesce(sum(points) FILTER (points > 0), 0)::BIGINT AS points_in,
    coalesce(sum(points) FILTER (points < 0), 0)::BIGINT AS points_out,
    -points_out / nullif(points_in, 0) AS spent_ratio
FROM transactions
