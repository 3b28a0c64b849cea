SELECT
    count(*) AS total_rows,
    count(*) - count(event_id) AS null_event_id,
    count(*) - count(collection) AS null_collection,
    count(*) - count(time_stamp) AS null_time_stamp,
    count(*) - count(ip) AS null_ip,
    count(*) - count(user_id_db) AS null_user_id_db,
    count(*) - count(device_id) AS null_device_id,
    count(*) - count(store_id) AS null_store_id,
    count(*) - count(product_id) AS null_product_id,
    count(*) - count(order_id) AS null_order_id,
    count(DISTINCT event_id) AS distinct_event_id,
    count(DISTINCT collection) AS distinct_collection,
    count(DISTINCT ip) AS distinct_ip,
    count(DISTINCT user_id_db) AS distinct_user_id_db,
    count(DISTINCT product_id) AS distinct_product_id,
    count(DISTINCT order_id) AS distinct_order_id
FROM raw_event
