-- uses: merge_distinct_products
SELECT id AS product_id, arg_min(url, listed.product_id) AS url
FROM (
    SELECT *, regexp_replace(product_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS id
    FROM merge_distinct_products
) AS listed
ANTI JOIN (
    SELECT product_id AS id FROM raw_product WHERE status = 'success' UNION SELECT product_id FROM page_fetches
) USING (id)
WHERE id <> ''
GROUP BY id
