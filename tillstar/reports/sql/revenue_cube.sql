-- uses: placed_sales
SELECT
    grouping(order_month) = 0 AS by_month, grouping(store_id) = 0 AS by_store, grouping(country_name) = 0 AS by_country,
    order_month, store_id, country_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers, sum(sales_amount_usd) AS revenue_usd
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM placed_sales)
GROUP BY CUBE (order_month, store_id, country_name)
HAVING count(*) > 0
