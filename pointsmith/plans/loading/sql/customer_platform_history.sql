WITH states AS (
    SELECT DISTINCT ON (customer_id, updated_at) customer_id, updated_at AS valid_from,
        coalesce(COLUMNS('^fl_') = 1, false)::INTEGER
    FROM customer_versions WHERE updated_at IS NOT NULL ORDER BY delivery_id DESC NULLS LAST
),
openings AS (
    FROM (SELECT *, concat(*COLUMNS('^fl_')) AS flags FROM states)
    QUALIFY flags IS DISTINCT FROM lag(flags) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT * EXCLUDE (flags),
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM openings
