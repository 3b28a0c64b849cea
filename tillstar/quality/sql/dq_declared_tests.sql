-- Each model's rows are read as JSON, so that one statement can evaluate the whole list of tests.
-- uses: dim_customer, dim_product, dim_date, dim_location, dim_device, dim_store, dim_currency
-- uses: fact_exchange_rate, fact_sales_order_detail
WITH model_rows AS (
    SELECT 'dim_customer' AS model, to_json(t) AS content FROM dim_customer AS t
    UNION ALL SELECT 'dim_product', to_json(t) FROM dim_product AS t
    UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date AS t
    UNION ALL SELECT 'dim_location', to_json(t) FROM dim_location AS t
    UNION ALL SELECT 'dim_device', to_json(t) FROM dim_device AS t
    UNION ALL SELECT 'dim_store', to_json(t) FROM dim_store AS t
    UNION ALL SELECT 'dim_currency', to_json(t) FROM dim_currency AS t
    UNION ALL SELECT 'fact_exchange_rate', to_json(t)
        FROM (SELECT *, currency_key || ',' || date_key AS "currency_key,date_key" FROM fact_exchange_rate) AS t
    UNION ALL SELECT 'fact_sales_order_detail', to_json(t) FROM fact_sales_order_detail AS t
), declarations(model, tests, column_names, low, high) AS (
    VALUES
    ('dim_customer', ['unique', 'not_null'], ['customer_key'], NULL, NULL),
    ('dim_customer', ['not_null'], ['customer_id', 'valid_from', 'valid_to', 'is_current'], NULL, NULL),
    ('dim_customer', ['in_set'], ['is_current'], NULL, NULL),
    ('dim_product', ['unique', 'not_null'], ['product_key', 'product_id'], NULL, NULL),
    ('dim_date', ['unique', 'not_null'], ['date_key', 'full_date'], NULL, NULL),
    ('dim_date', ['between'], ['month_number'], 1, 12),
    ('dim_date', ['between'], ['quarter_number'], 1, 4),
    ('dim_location', ['unique', 'not_null'], ['location_key'], NULL, NULL),
    ('dim_device', ['unique', 'not_null'], ['device_key', 'device_id'], NULL, NULL),
    ('dim_store', ['unique', 'not_null'], ['store_key', 'store_id'], NULL, NULL),
    ('dim_currency', ['unique', 'not_null'], ['currency_key', 'currency_code'], NULL, NULL),
    ('fact_exchange_rate', ['unique', 'not_null'], ['exchange_rate_key'], NULL, NULL),
    ('fact_exchange_rate', ['not_null', 'relationships'], ['currency_key', 'date_key'], NULL, NULL),
    ('fact_exchange_rate', ['compound_unique'], ['currency_key,date_key'], NULL, NULL),
    ('fact_exchange_rate', ['not_null', 'between'], ['exchange_rate_to_usd'], 0, NULL),
    ('fact_sales_order_detail', ['unique', 'not_null'], ['sales_order_detail_key'], NULL, NULL),
    ('fact_sales_order_detail', ['not_null', 'relationships'],
     ['customer_key', 'product_key', 'date_key', 'location_key', 'device_key', 'store_key', 'currency_key'], NULL,
         NULL),
    ('fact_sales_order_detail', ['not_null'], ['order_id', 'event_id'], NULL, NULL),
    ('fact_sales_order_detail', ['not_null', 'between'], ['order_qty', 'sales_amount_usd'], 0, NULL)
), declared AS (
    SELECT model, column_name, unnest(tests) AS test, low, high
    FROM (SELECT *, unnest(column_names) AS column_name FROM declarations)
), cells AS (
    SELECT declared.*, content ->> column_name AS value, count(content) AS occurrences
    FROM declared LEFT JOIN model_rows USING (model)
    GROUP BY ALL
)
SELECT
    model, column_name, test,
    coalesce(sum(CASE
        WHEN value IS NULL THEN if(test = 'not_null', occurrences, 0)
        WHEN test LIKE '%unique' THEN (occurrences > 1)::INT
        WHEN test = 'in_set' AND value NOT IN ('true', 'false') THEN occurrences
        WHEN test = 'between' AND try_cast(value AS DOUBLE) NOT BETWEEN low AND high THEN occurrences
        WHEN test = 'relationships' AND in_dimension IS NULL THEN occurrences
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM cells
LEFT JOIN (SELECT DISTINCT column_name, value, true AS in_dimension FROM cells WHERE model LIKE 'dim%')
    USING (column_name, value)
GROUP BY model, column_name, test
