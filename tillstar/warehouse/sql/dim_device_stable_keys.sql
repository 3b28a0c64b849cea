-- uses: events_by_run
SELECT device_id, row_number() OVER (ORDER BY min(run), device_id) AS device_key, min(run) AS first_run
FROM events_by_run
WHERE device_id IS NOT NULL
GROUP BY device_id
