-- Every checkout event with the totals of its sales lines.
-- uses: distinct_events, dollar_sales
SELECT
    event_id, e.order_id, e.store_id, e.device_id, e.time_stamp, count(cart_product_index) AS lines,
    sum(order_qty)::BIGINT AS units, sum(sales_amount_usd) AS revenue_usd
FROM distinct_events AS e
LEFT JOIN dollar_sales USING (event_id)
WHERE collection = 'checkout_success'
GROUP BY ALL
