WITH RECURSIVE takings AS (
    SELECT DISTINCT customer_id, moment, product_id
    FROM product_rows WHERE starts_with(category, 'item_')
),
linked AS (
    SELECT one.customer_id, other.customer_id AS other_id
    FROM takings one JOIN takings other USING (moment, product_id)
    WHERE one.customer_id <> other.customer_id
    GROUP BY ALL HAVING count(DISTINCT moment::DATE) >= 2
),
reachable AS (
    SELECT customer_id, other_id FROM linked
    UNION
    SELECT reachable.customer_id, linked.other_id
    FROM reachable JOIN linked ON linked.customer_id = reachable.other_id
)
SELECT customer_id, min(other_id) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM linked WHERE linked.customer_id = reachable.customer_id) AS links
FROM reachable GROUP BY customer_id
