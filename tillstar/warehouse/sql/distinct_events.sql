-- One row per event.
SELECT DISTINCT ON (event_id) * FROM raw_event
