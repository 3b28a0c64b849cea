SELECT check_name, key_value, count(*) AS total_rows, count(DISTINCT content) AS versions
FROM (
    SELECT 'event_id' AS check_name, event_id AS key_value, to_json(t) AS content FROM raw_event AS t
    UNION ALL SELECT 'ip', ip, to_json(t) FROM raw_ip_location AS t
    UNION ALL SELECT 'product_id', product_id, to_json(t) FROM raw_product AS t
    UNION ALL SELECT 'order_id', order_id, to_json(t) FROM raw_event AS t WHERE collection = 'checkout_success'
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
