-- uses: traced_events
SELECT
    a.event_id, a.device_id, a.product_id, c.event_id AS checkout_event_id,
    c.time_stamp - a.time_stamp AS seconds_to_checkout, c.event_id IS NULL AS abandoned
FROM traced_events AS a
LEFT JOIN (
    SELECT event_id, device_id, time_stamp, unnest([m.product_id FOR m IN cart_products]) AS bought
    FROM traced_events
    WHERE collection = 'checkout_success'
) AS c ON c.device_id = a.device_id AND bought = a.product_id AND c.time_stamp - a.time_stamp BETWEEN 0 AND 86400
WHERE a.collection = 'add_to_cart_action' AND a.product_id <> ''
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY c.time_stamp, c.event_id) = 1
