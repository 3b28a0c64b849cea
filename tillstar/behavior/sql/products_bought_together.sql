WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS holding
    FROM (
        SELECT DISTINCT event_id, unnest([m.product_id FOR m IN cart_products]) AS item
        FROM raw_event
        WHERE collection = 'checkout_success'
    )
    WHERE item <> ''
)
SELECT
    a.item AS product_a, b.item AS product_b, count(*) AS baskets, a.holding AS baskets_a, b.holding AS baskets_b,
    count(*) * (SELECT count(DISTINCT event_id) FROM items) / (a.holding * b.holding) AS lift
FROM items AS a
JOIN items AS b ON a.event_id = b.event_id AND a.item < b.item
GROUP BY a.item, b.item, a.holding, b.holding
HAVING count(*) >= 2
