SELECT
    row_number() OVER (ORDER BY device_id) AS device_key,
    device_id,
    first(user_agent ORDER BY time_stamp DESC NULLS LAST, event_id DESC) AS user_agent,
    first(resolution ORDER BY time_stamp DESC NULLS LAST, event_id DESC) AS screen_resolution,
    make_timestamp(min(time_stamp) * 1000000) AS first_seen_at,
    make_timestamp(max(time_stamp) * 1000000) AS last_seen_at
FROM raw_event
WHERE device_id IS NOT NULL
GROUP BY device_id
