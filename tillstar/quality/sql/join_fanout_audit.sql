SELECT *, copies * copies * lines * greatest(ip_rows, 1) AS joined_rows
FROM (
    SELECT DISTINCT
        event_id,
        count(*) OVER (PARTITION BY event_id) AS copies,
        coalesce(list_count([m.product_id FOR m IN cart_products]), 0) AS lines,
        (SELECT count(*) FROM raw_ip_location AS l WHERE l.ip = e.ip) AS ip_rows
    FROM raw_event AS e
    WHERE collection = 'checkout_success'
)
WHERE joined_rows > lines
