-- uses: dollar_sales, dim_store
SELECT
    store_id, store_name, sum(sales_amount_usd) AS revenue_usd, sum(order_qty)::BIGINT AS units,
    count(DISTINCT order_id) AS orders
FROM dollar_sales
LEFT JOIN dim_store USING (store_id)
GROUP BY ALL
