-- uses: cart_members
SELECT DISTINCT
    event_id, cart_product_index, member.price AS price, unit_price,
    CASE
        WHEN regexp_full_match(coalesce(member.price, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'missing'
        WHEN regexp_matches(member.price, ',\d\d?$') THEN 'decimal_comma'
        WHEN unit_price IS NULL THEN 'unreadable'
        WHEN contains(member.price, '-') THEN 'sign_lost'
    END AS issue,
    CASE WHEN issue = 'decimal_comma' THEN try_cast(
        '0' || regexp_replace(member.price, ',\d+$|\D', '', 'g') || '.' || regexp_extract(member.price, '\d+$')
        AS DECIMAL(22, 9)
    ) END AS repaired_price
FROM cart_members
WHERE issue IS NOT NULL
