SELECT
    count(*) AS total_rows,
    count(*) - count(ip) AS null_ip,
    count(*) - count(country_code) AS null_country_code,
    count(*) - count(country_name) AS null_country_name,
    count(*) - count(region) AS null_region,
    count(*) - count(city) AS null_city,
    count(DISTINCT ip) AS distinct_ip,
    count(DISTINCT country_code) AS distinct_country_code,
    count(DISTINCT country_name) AS distinct_country_name,
    count(DISTINCT region) AS distinct_region,
    count(DISTINCT city) AS distinct_city
FROM raw_ip_location
