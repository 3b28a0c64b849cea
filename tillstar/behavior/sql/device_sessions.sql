-- uses: traced_events
WITH gaps AS (
    SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp, event_id) AS idle
    FROM traced_events
), numbered AS (
    SELECT *, sum(if(idle <= 1800, 0, 1)) OVER (PARTITION BY device_id ORDER BY time_stamp, event_id) AS session_no
    FROM gaps
)
SELECT
    device_id, session_no::INT AS session_no,
    make_timestamp(min(time_stamp) * 1000000) AS started_at, make_timestamp(max(time_stamp) * 1000000) AS ended_at,
    count(*) AS events,
    count(*) FILTER (collection = 'view_product_detail') AS product_views,
    count(*) FILTER (collection = 'checkout_success') AS checkouts,
    first(current_url ORDER BY time_stamp, event_id) AS entry_url
FROM numbered
GROUP BY ALL
