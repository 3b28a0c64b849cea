SELECT
    event_id, order_id, user_id_db AS customer_id, store_id, device_id, ip AS ip_address, time_stamp,
    make_timestamp(time_stamp * 1000000) AS event_timestamp,
    event_timestamp::DATE AS order_date,
    CASE
        WHEN regexp_full_match(local_time, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            AND local_time >= '0001'
        THEN try_strptime(local_time, '%Y-%m-%d %H:%M:%S')
    END AS order_datetime_local,
    strftime(order_datetime_local, '%H:%M:%S') AS order_time_local,
    current_url, referrer_url, email_address, user_agent, resolution, cart_products
FROM raw_event
WHERE collection = 'checkout_success'
