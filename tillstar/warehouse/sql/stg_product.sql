SELECT product_id, product_name, url AS product_url, final_url
FROM raw_product
WHERE product_id IS NOT NULL
