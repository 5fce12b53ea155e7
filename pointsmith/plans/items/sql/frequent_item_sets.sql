WITH RECURSIVE owned AS (
    SELECT *, count(DISTINCT customer_id) OVER () AS collectors FROM ($owned_items)
),
held AS (
    SELECT customer_id, [product_id] AS item_ids, collectors FROM owned
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, collectors / 100)
    UNION ALL
    SELECT customer_id, list_append(item_ids, product_id), owned.collectors
    FROM held JOIN owned USING (customer_id) WHERE product_id > item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY item_ids, product_id) >= greatest(5, owned.collectors / 100)
)
SELECT item_ids, len(item_ids) AS set_size, count(*) AS customers, count(*) / collectors AS support
FROM held GROUP BY item_ids, collectors
