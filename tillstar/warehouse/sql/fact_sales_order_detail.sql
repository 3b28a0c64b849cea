-- uses: placed_sales, dim_customer, dim_product, dim_device, dim_store, dim_currency
SELECT
    (('0x' || md5(event_id || '|' || cart_product_index)[:16])::UBIGINT & 9223372036854775807)::BIGINT
        AS sales_order_detail_key,
    event_id, cart_product_index, customer_key, product_key, strftime(order_date, '%Y%m%d')::BIGINT AS date_key,
    location_key, device_key, store_key, currency_key, order_id, ip_address, currency_code, order_qty, unit_price,
    sales_amount, exchange_rate_to_usd, unit_price_usd, sales_amount_usd, order_date,
    event_timestamp AS order_datetime_utc, order_datetime_local, order_time_local
FROM placed_sales
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_device USING (device_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_currency USING (currency_code)
