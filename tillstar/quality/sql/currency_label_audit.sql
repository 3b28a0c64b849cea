-- uses: cart_members
SELECT
    member.currency AS label, currency_code, count(DISTINCT (event_id, cart_product_index)) AS lines,
    count(DISTINCT store_id) AS stores, currency_code IN (SELECT currency_code FROM exchange_rate_monthly) AS has_rate
FROM cart_members
GROUP BY member.currency, currency_code
