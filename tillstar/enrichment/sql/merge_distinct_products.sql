-- uses: extract_product_events, product_event_types
SELECT product_id, url, source_event
FROM extract_product_events
JOIN product_event_types USING (source_event)
WHERE product_id <> '' AND url <> ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY trust, event_id) = 1
