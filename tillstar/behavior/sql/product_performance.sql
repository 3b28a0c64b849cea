-- uses: distinct_events, dollar_sales
SELECT
    product_id, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers, coalesce(cart_adds, 0) AS cart_adds,
    units, revenue_usd
FROM (
    SELECT
        product_id,
        count(*) FILTER (collection = 'view_product_detail') AS views,
        count(DISTINCT device_id) FILTER (collection = 'view_product_detail' AND device_id <> '') AS viewers,
        count(*) FILTER (collection = 'add_to_cart_action') AS cart_adds
    FROM distinct_events
    WHERE collection IN ('view_product_detail', 'add_to_cart_action')
    GROUP BY ALL
)
FULL JOIN (
    SELECT product_id, sum(order_qty)::BIGINT AS units, sum(sales_amount_usd) AS revenue_usd
    FROM dollar_sales GROUP BY ALL
) USING (product_id)
WHERE product_id <> ''
