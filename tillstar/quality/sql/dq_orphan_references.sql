-- uses: distinct_events, dollar_sales
SELECT check_name, missing_value, count(*) AS uses
FROM (
    SELECT 'ip' AS check_name, ip AS missing_value FROM distinct_events ANTI JOIN raw_ip_location USING (ip)
    UNION ALL
    SELECT 'product', product_id FROM dollar_sales ANTI JOIN raw_product USING (product_id)
    UNION ALL
    SELECT 'rate', currency_code || '|' || strftime(order_date, '%Y-%m')
    FROM dollar_sales WHERE exchange_rate_to_usd IS NULL
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
