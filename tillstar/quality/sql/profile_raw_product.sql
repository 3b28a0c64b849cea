SELECT
    count(*) AS total_rows,
    count(*) - count(product_id) AS null_product_id,
    count(*) - count(product_name) AS null_product_name,
    count(*) - count(url) AS null_url,
    count(*) - count(status_code) AS null_status_code,
    count(*) - count(status) AS null_status,
    count(DISTINCT product_id) AS distinct_product_id,
    count(DISTINCT product_name) AS distinct_product_name,
    count(DISTINCT status_code) AS distinct_status_code,
    count(DISTINCT status) AS distinct_status
FROM raw_product
