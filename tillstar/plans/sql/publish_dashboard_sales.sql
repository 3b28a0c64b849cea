-- uses: fact_sales_incremental, fact_sales_order_detail
-- uses: dim_customer, dim_product, dim_date, dim_location, dim_device, dim_store, dim_currency
SELECT
    event_id, cart_product_index, kept.order_id, customer_id, dim_product.product_id, product_name, full_date,
    country_name, region_name, city_name, device_id, screen_resolution, store_id, store_name,
    dim_currency.currency_code, currency_name, kept.order_qty, kept.sales_amount_usd
FROM fact_sales_incremental AS kept
JOIN fact_sales_order_detail USING (event_id, cart_product_index)
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_device USING (device_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_currency USING (currency_key)
