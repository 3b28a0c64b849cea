-- uses: dollar_sales
SELECT
    store_id, isodow(order_datetime_local)::INT AS local_weekday, hour(order_datetime_local)::INT AS local_hour,
    count(DISTINCT event_id) AS checkouts, sum(sales_amount_usd) AS revenue_usd
FROM dollar_sales
GROUP BY ALL
