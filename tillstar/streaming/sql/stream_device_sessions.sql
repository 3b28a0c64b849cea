-- uses: device_sessions
SELECT device_id, started_at, ended_at, events, checkouts > 0 AS has_checkout FROM device_sessions
