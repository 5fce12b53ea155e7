WITH flags AS (
    FROM customers UNPIVOT INCLUDE NULLS (
        flag FOR name IN (fl_twitch, fl_youtube, fl_email, fl_bluesky, fl_instagram)
    )
)
SELECT platform, count(customer_id) AS customers, count(*) FILTER (flag = 1) AS connected,
    count(customer_id) - count(flag) AS unknown_flags,
    connected / nullif(count(customer_id), 0) AS share
FROM unnest(['twitch', 'youtube', 'email', 'bluesky', 'instagram']) platforms(platform)
LEFT JOIN flags ON name = 'fl_' || platform
GROUP BY platform
