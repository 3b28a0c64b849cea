-- uses: placed_sales
SELECT
    event_id, cart_product_index, order_id, customer_id, store_id, product_id, country_name, currency_code, order_qty,
    sales_amount, sales_amount_usd, event_timestamp AS order_datetime_utc
FROM placed_sales
