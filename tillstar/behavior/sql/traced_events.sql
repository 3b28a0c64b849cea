-- The events that can be placed on a device's timeline.
-- uses: distinct_events
SELECT * FROM distinct_events WHERE time_stamp IS NOT NULL AND device_id <> ''
