-- uses: dollar_sales
SELECT
    store_id, date_trunc('hour', event_timestamp) AS hour_start, count(DISTINCT event_id) AS checkouts,
    sum(order_qty)::BIGINT AS units, sum(sales_amount_usd) AS revenue_usd
FROM dollar_sales
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
