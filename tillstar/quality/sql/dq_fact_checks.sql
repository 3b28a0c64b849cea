-- uses: fact_sales_order_detail
WITH lines AS (SELECT fact.* FROM fact_sales_order_detail AS fact JOIN raw_event USING (event_id))
SELECT 'duplicate_sales_order_detail_key' AS test_name, event_id, cart_product_index, count(*) AS total_rows
FROM lines
GROUP BY ALL
HAVING total_rows > 1
UNION ALL
SELECT 'null_' || name, event_id, cart_product_index, 1
FROM lines
UNPIVOT INCLUDE NULLS (value FOR name IN (customer_key, date_key, location_key, device_key, store_key, currency_key))
WHERE value IS NULL
UNION ALL
SELECT 'negative_' || name, event_id, cart_product_index, 1
FROM lines UNPIVOT (value FOR name IN (sales_amount, sales_amount_usd))
WHERE value < 0
