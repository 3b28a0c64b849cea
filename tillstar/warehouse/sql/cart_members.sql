-- Every member of every checkout cart, copies included, with its checkout's columns.
-- uses: stg_checkout_success, currency_labels
SELECT
    members.* EXCLUDE (cart_products),
    member.product_id AS product_id,
    member.amount AS order_qty,
    try_cast(regexp_replace(member.price, '[^0-9.]', '', 'g') AS DECIMAL(22, 9)) AS unit_price,
    coalesce(code, if(upper(trimmed) = 'LEI', 'RON', upper(trimmed))) AS currency_code
FROM (
    SELECT *, regexp_replace(coalesce(member.currency, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '',
        'g') AS trimmed
    FROM (
        SELECT *, unnest(cart_products) AS member,
            (generate_subscripts(cart_products, 1) - 1)::INT AS cart_product_index
        FROM stg_checkout_success
    )
) AS members
LEFT JOIN currency_labels ON label = trimmed
