WITH markets(position, ending, market) AS (
    VALUES (1, 'co.uk', 'UK'), (2, 'fr', 'France'), (3, 'de', 'Germany'), (4, 'it', 'Italy'),
           (5, 'es', 'Spain'), (6, 'nl', 'Netherlands'), (7, 'se', 'Sweden'), (8, 'com', 'Global')
), seen AS (
    SELECT
        store_id,
        first(host ORDER BY time_stamp DESC NULLS LAST, event_id DESC) FILTER (host <> '') AS store_domain,
        make_timestamp(min(time_stamp) * 1000000) AS first_seen_at,
        make_timestamp(max(time_stamp) * 1000000) AS last_seen_at
    FROM (SELECT *, regexp_extract(current_url, 'https?://([^/]+)', 1) AS host FROM raw_event)
    WHERE store_id IS NOT NULL
    GROUP BY store_id
)
SELECT
    row_number() OVER (ORDER BY store_id) AS store_key,
    store_id,
    'Quorvella ' || coalesce(
        (SELECT arg_min(market, position) FROM markets WHERE contains(store_domain, 'quorvella.' || ending)),
        'Store ' || store_id
    ) AS store_name,
    store_domain, first_seen_at, last_seen_at
FROM seen
