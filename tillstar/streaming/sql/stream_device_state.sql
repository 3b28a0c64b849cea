-- uses: dim_device
SELECT * EXCLUDE (device_key) FROM dim_device
