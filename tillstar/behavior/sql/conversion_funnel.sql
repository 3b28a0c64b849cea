-- uses: traced_events
WITH views AS (
    SELECT store_id, device_id, min(time_stamp) AS viewed_at
    FROM traced_events
    WHERE collection = 'view_product_detail' AND store_id IS NOT NULL
    GROUP BY ALL
), carts AS (
    SELECT
        store_id, device_id,
        min(time_stamp) FILTER (collection = 'add_to_cart_action' AND time_stamp >= viewed_at) AS carted_at
    FROM views JOIN traced_events USING (store_id, device_id)
    GROUP BY ALL
)
SELECT
    store_id,
    count(DISTINCT device_id) AS viewed,
    count(DISTINCT device_id) FILTER (carted_at IS NOT NULL) AS carted,
    count(DISTINCT device_id) FILTER (collection = 'checkout_success' AND time_stamp >= carted_at) AS purchased,
    purchased / viewed AS conversion_rate
FROM carts JOIN traced_events USING (store_id, device_id)
GROUP BY store_id
