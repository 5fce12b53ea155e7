WITH owned AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS owners FROM ($owned_items))
SELECT one.product_id AS item_a, other.product_id AS item_b, count(*) AS customers_both,
    one.owners AS customers_a, other.owners AS customers_b, count(*) / one.owners AS confidence,
    count(*) * (SELECT count(DISTINCT customer_id) FROM owned) / (one.owners * other.owners) AS lift
FROM owned one JOIN owned other USING (customer_id)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.owners, other.owners HAVING count(*) >= 3
