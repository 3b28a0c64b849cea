-- uses: events_by_run
WITH sources AS (
    SELECT
        user_id_db AS customer_id, taken_at,
        first(email_address ORDER BY time_stamp DESC NULLS LAST, event_id DESC)
            FILTER (email_address IS NOT NULL) AS address
    FROM events_by_run
    JOIN (VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-02-01'), (3, TIMESTAMP '2024-04-01'))
        AS snapshots(number, taken_at) ON run <= number
    WHERE collection = 'checkout_success' AND user_id_db IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM sources
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY taken_at)
    QUALIFY row_number() OVER in_order = 1 OR address IS DISTINCT FROM lag(address) OVER in_order
)
SELECT
    customer_id, taken_at AS valid_from,
    lead(taken_at) OVER (PARTITION BY customer_id ORDER BY taken_at) AS valid_to, address AS email_address
FROM changes
