-- uses: dollar_sales
SELECT
    year(order_date)::INT AS year_number, month(order_date)::INT AS month_number, sum(sales_amount_usd) AS revenue_usd,
    count(DISTINCT order_id) AS orders, count(*) AS lines, count(*) - count(sales_amount_usd) AS unconverted_lines
FROM dollar_sales
GROUP BY ALL
