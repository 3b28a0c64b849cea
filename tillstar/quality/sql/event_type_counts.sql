SELECT
    export_date, collection, count(*) AS total_rows, count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (make_timestamp(time_stamp * 1000000)::DATE < export_date) AS late_events
FROM raw_event
GROUP BY ALL
