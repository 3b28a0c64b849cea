-- Every address lookup with the key of its place.
SELECT dense_rank() OVER (ORDER BY [coalesce(part, '') FOR part IN place]) AS location_key, ip, place
FROM (
    SELECT ip, [nullif(part, '') FOR part IN [country_code, country_name, region, city]] AS place
    FROM raw_ip_location
    WHERE ip IS NOT NULL
)
