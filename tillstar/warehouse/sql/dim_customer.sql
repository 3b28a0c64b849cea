SELECT
    row_number() OVER (ORDER BY user_id_db) AS customer_key,
    user_id_db AS customer_id,
    lower(regexp_replace(address, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS email_address,
    make_timestamp(first_second * 1000000) AS valid_from,
    TIMESTAMP '3000-01-01' AS valid_to,
    true AS is_current
FROM (
    SELECT user_id_db, min(time_stamp) AS first_second,
        first(email_address ORDER BY time_stamp DESC NULLS LAST, event_id DESC)
            FILTER (email_address IS NOT NULL) AS address
    FROM raw_event
    WHERE user_id_db IS NOT NULL
    GROUP BY ALL
)
