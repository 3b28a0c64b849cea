-- uses: placed_sales
SELECT
    country_name,
    (row_number() OVER (PARTITION BY country_name ORDER BY revenue_usd DESC, product_id))::INT AS position,
    product_id, revenue_usd,
    revenue_usd::DOUBLE / nullif(sum(revenue_usd) OVER (PARTITION BY country_name), 0)::DOUBLE AS share
FROM (SELECT country_name, product_id, sum(sales_amount_usd) AS revenue_usd FROM placed_sales GROUP BY ALL)
WHERE revenue_usd IS NOT NULL
QUALIFY position <= 3
