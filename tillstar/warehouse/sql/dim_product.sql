SELECT
    row_number() OVER (ORDER BY id) AS product_key,
    id AS product_id,
    coalesce(max(product_name), 'Unknown Product ' || id) AS product_name,
    max(url) AS product_url,
    max(final_url) AS final_url
FROM (
    SELECT DISTINCT unnest(list_concat([product_id, viewing_product_id], [m.product_id FOR m IN cart_products])) AS id
    FROM raw_event
)
LEFT JOIN raw_product ON raw_product.product_id = id
WHERE id IS NOT NULL
GROUP BY id
