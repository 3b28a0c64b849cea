-- uses: keyed_lookups
SELECT DISTINCT
    location_key, place[1] AS country_code, place[2] AS country_name, place[3] AS region_name, place[4] AS city_name
FROM keyed_lookups
