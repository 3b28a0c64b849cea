-- uses: dollar_sales
WITH calendar AS (
    SELECT store_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM dollar_sales
    WHERE store_id IS NOT NULL
    GROUP BY store_id
), days AS (
    SELECT store_id, order_date, coalesce(sum(sales_amount_usd), 0) AS revenue_usd
    FROM calendar LEFT JOIN dollar_sales USING (store_id, order_date)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue_usd) OVER (PARTITION BY store_id ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d_usd,
    sum(revenue_usd) OVER (PARTITION BY store_id ORDER BY order_date) AS running_revenue_usd
FROM days
