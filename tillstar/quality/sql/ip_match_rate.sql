SELECT count(*) AS total_event_rows_with_ip, count(*) - count(listed) AS unmatched_ip_rows,
    count(listed) AS matched_ip_rows
FROM raw_event
LEFT JOIN (SELECT ip, true AS listed FROM raw_ip_location) USING (ip)
WHERE ip IS NOT NULL
