SELECT count(*) AS total_rows FROM raw_event
