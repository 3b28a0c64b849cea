-- uses: distinct_events, product_event_types
SELECT
    event_id, source_event,
    if(trust = 7, viewing_product_id, coalesce(nullif(product_id, ''), viewing_product_id)) AS product_id,
    if(trust = 7, referrer_url, current_url) AS url
FROM distinct_events
JOIN product_event_types ON source_event = collection
