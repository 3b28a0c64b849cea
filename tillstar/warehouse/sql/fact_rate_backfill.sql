-- uses: dollar_sales
SELECT
    event_id, cart_product_index, currency_code,
    CASE WHEN monthly IS NOT NULL THEN 'monthly' WHEN earlier IS NOT NULL THEN 'earlier_month'
         WHEN flat IS NOT NULL THEN 'flat' ELSE 'none' END AS rate_source,
    coalesce(monthly, earlier, flat) AS exchange_rate_to_usd,
    round(sales_amount * coalesce(monthly, earlier, flat), 9)::DECIMAL(38, 9) AS sales_amount_usd
FROM (
    SELECT
        event_id, cart_product_index, currency_code, sales_amount, exchange_rate_to_usd AS monthly,
        (SELECT arg_max(r.exchange_rate_to_usd, rate_month) FROM exchange_rate_monthly AS r
         WHERE r.currency_code = s.currency_code AND rate_month <= s.order_date) AS earlier,
        (SELECT r.exchange_rate_to_usd FROM exchange_rate AS r WHERE r.currency_code = s.currency_code) AS flat
    FROM dollar_sales AS s
)
