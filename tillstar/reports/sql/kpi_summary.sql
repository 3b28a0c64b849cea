-- uses: fact_sales_order_detail
SELECT
    sum(sales_amount_usd) AS total_revenue_usd, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_key) AS total_customers, sum(order_qty)::BIGINT AS total_products_sold
FROM fact_sales_order_detail
