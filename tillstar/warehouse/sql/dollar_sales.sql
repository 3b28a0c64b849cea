-- Sales lines under their natural ids, without copies.
-- uses: cart_members
SELECT
    lines.*,
    exchange_rate_to_usd,
    round(unit_price * exchange_rate_to_usd, 9)::DECIMAL(38, 9) AS unit_price_usd,
    round(sales_amount * exchange_rate_to_usd, 9)::DECIMAL(38, 9) AS sales_amount_usd
FROM (
    SELECT DISTINCT ON (event_id, cart_product_index)
        *, try((order_qty::DECIMAL(19, 0) * unit_price)::DECIMAL(22, 9)) AS sales_amount
    FROM cart_members
    WHERE product_id IS NOT NULL
) AS lines
LEFT JOIN exchange_rate_monthly AS rates
    ON rates.currency_code = lines.currency_code AND rate_month = date_trunc('month', order_date)
