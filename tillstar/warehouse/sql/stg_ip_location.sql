SELECT ip AS ip_address, country_code, country_name, region AS region_name, city AS city_name
FROM raw_ip_location
WHERE ip IS NOT NULL
