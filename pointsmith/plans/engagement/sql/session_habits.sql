SELECT customer_id, count(*) AS sessions, count(*) FILTER (transactions = 1) AS single_sessions,
    sum(seconds)::BIGINT AS total_seconds, max(seconds) AS longest_seconds,
    median(seconds) AS median_seconds, avg(transactions) AS tx_per_session
FROM (SELECT *, date_diff('second', session_start, session_end) AS seconds FROM ($stream_sessions))
GROUP BY customer_id
