-- uses: placed_sales
SELECT country_code, country_name, sum(sales_amount_usd) AS revenue_usd, count(DISTINCT order_id) AS orders
FROM placed_sales
GROUP BY ALL
