SELECT spent.transaction_id, spent.customer_id, spent.moment AS redeemed_at, spent.points,
    count(past.transaction_id) AS tx_life,
    count(*) FILTER (spent.day - past.day < 56) AS tx_d56,
    count(*) FILTER (spent.day - past.day < 28) AS tx_d28,
    count(*) FILTER (spent.day - past.day < 14) AS tx_d14,
    count(*) FILTER (spent.day - past.day < 7) AS tx_d7,
    coalesce(sum(past.points), 0)::BIGINT AS balance_before,
    count(*) FILTER (past.points < 0) AS earlier_redemptions,
    min(date_diff('second', past.moment, spent.moment)) AS seconds_since_last
FROM (FROM timed WHERE points < 0) spent
LEFT JOIN timed past ON past.customer_id = spent.customer_id AND past.moment < spent.moment
GROUP BY ALL
