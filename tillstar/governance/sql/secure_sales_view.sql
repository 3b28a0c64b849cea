-- uses: dollar_sales
SELECT 'admin' AS role, event_id, cart_product_index, order_id, ip_address, sales_amount_usd FROM dollar_sales
UNION ALL
SELECT 'viewer', event_id, cart_product_index, order_id, CASE
    WHEN regexp_full_match(ip_address, '(\d{1,3}\.){3}\d{1,3}') THEN regexp_replace(ip_address, '\d+$', '0')
    WHEN ip_address IS NOT NULL THEN '****'
END, sales_amount_usd
FROM dollar_sales
