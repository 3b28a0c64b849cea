-- uses: dim_currency
SELECT
    row_number() OVER (ORDER BY currency_code, rate_month) AS exchange_rate_key,
    currency_key, strftime(rate_month, '%Y%m%d')::BIGINT AS date_key, currency_code, rate_month, exchange_rate_to_usd
FROM exchange_rate_monthly
JOIN dim_currency USING (currency_code)
