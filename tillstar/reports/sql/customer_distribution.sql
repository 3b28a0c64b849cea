-- uses: placed_sales
SELECT country_name, count(DISTINCT customer_id) AS customers
FROM placed_sales
GROUP BY ALL
