SELECT DISTINCT event_id, collection, time_stamp, device_id, store_id, order_id, export_date FROM raw_event
