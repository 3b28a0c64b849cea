-- uses: traced_events, checkout_totals
WITH touches AS (
    SELECT
        device_id, time_stamp AS touched_at, event_id AS touch_id,
        nullif(lower(regexp_replace(utm_source, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')), '') AS source,
        nullif(lower(regexp_replace(utm_medium, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')), '') AS medium
    FROM traced_events
    WHERE source IS NOT NULL
), credited AS (
    SELECT source, medium, revenue_usd
    FROM checkout_totals AS c
    LEFT JOIN touches AS t ON t.device_id = c.device_id AND time_stamp - touched_at BETWEEN 0 AND 604800
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY touched_at DESC, touch_id DESC) = 1
)
SELECT source AS utm_source, medium AS utm_medium, count(*) AS checkouts, sum(revenue_usd) AS revenue_usd
FROM credited
GROUP BY ALL
