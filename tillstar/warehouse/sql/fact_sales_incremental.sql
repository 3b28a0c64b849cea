-- A line is stored by the run that first sees it, unless an earlier run saw an order at least as new.
-- uses: dollar_sales, events_by_run
WITH lines AS (SELECT * FROM dollar_sales JOIN (SELECT event_id, run FROM events_by_run) USING (event_id))
SELECT
    event_id, cart_product_index, run AS load_run, order_id, product_id, currency_code, order_qty, sales_amount,
    sales_amount_usd, event_timestamp AS order_datetime_utc
FROM lines
WHERE run = 1 OR event_timestamp > (
    SELECT coalesce(max(earlier.event_timestamp), TIMESTAMP '1900-01-01')
    FROM lines AS earlier WHERE earlier.run < lines.run
)
