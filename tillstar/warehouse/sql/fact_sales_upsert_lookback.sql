-- uses: dollar_sales, events_by_run
WITH candidates AS (
    SELECT *, unnest(range(run, 4))::INT AS writer
    FROM dollar_sales JOIN (SELECT event_id, run FROM events_by_run) USING (event_id)
)
SELECT
    event_id, cart_product_index, min(writer) AS first_run, max(writer) AS last_run, order_id, order_qty,
    sales_amount_usd, event_timestamp AS order_datetime_utc
FROM candidates
WHERE writer = 1 OR event_timestamp + INTERVAL 7 DAY > (
    SELECT coalesce(max(earlier.event_timestamp), TIMESTAMP '1900-01-01')
    FROM candidates AS earlier
    WHERE earlier.run < candidates.writer
)
GROUP BY ALL
