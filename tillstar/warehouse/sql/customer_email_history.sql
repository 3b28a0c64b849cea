WITH observed AS (
    SELECT user_id_db AS customer_id, make_timestamp(time_stamp * 1000000) AS valid_from,
        arg_max(address, event_id) AS address
    FROM (SELECT *, lower(regexp_replace(email_address, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '',
        'g')) AS address FROM raw_event)
    WHERE time_stamp IS NOT NULL AND user_id_db <> '' AND address <> ''
    GROUP BY ALL
), changes AS (
    SELECT * FROM observed
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    customer_id, (row_number() OVER in_order)::INT AS version_no, address AS email_address, valid_from,
    lead(valid_from, 1, TIMESTAMP '3000-01-01') OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
