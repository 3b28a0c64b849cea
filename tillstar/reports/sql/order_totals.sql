-- uses: checkout_totals
SELECT
    order_id, event_id, store_id, make_timestamp(time_stamp * 1000000) AS ordered_at,
    count(*) OVER (PARTITION BY order_id) AS checkout_events, lines, units, revenue_usd
FROM checkout_totals
WHERE order_id <> ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY time_stamp NULLS LAST, event_id) = 1
