-- uses: dollar_sales, dim_product
SELECT product_id, product_name, sum(sales_amount_usd) AS revenue_usd, sum(order_qty)::BIGINT AS units
FROM dollar_sales
JOIN dim_product USING (product_id)
GROUP BY ALL
