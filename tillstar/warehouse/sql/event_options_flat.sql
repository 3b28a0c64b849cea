SELECT event_id, (generate_subscripts(option, 1) - 1)::INT AS option_index, unnest(option, recursive := true)
FROM raw_event
