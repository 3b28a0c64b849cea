SELECT DISTINCT ip FROM raw_event WHERE ip <> ''
