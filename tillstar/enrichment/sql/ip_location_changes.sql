-- uses: keyed_lookups
WITH stored AS (
    SELECT ip, arg_max(place, location_key) AS place, [try_cast(part AS SMALLINT) FOR part IN split(ip, '.')] AS o
    FROM keyed_lookups
    GROUP BY ip
), located AS (
    SELECT
        ip, range_id, nullif(country_code, '') AS new_country_code, nullif(country_name, '') AS new_country_name,
        nullif(region, '') AS new_region, nullif(city, '') AS new_city
    FROM stored
    JOIN ip_ranges ON ((o[1]::BIGINT * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN start_num AND end_num
    WHERE regexp_full_match(ip, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})') AND list_max(o) <= 255
)
SELECT
    ip AS ip_address,
    CASE WHEN range_id IS NULL THEN 'lost'
         WHEN place[1:2] IS DISTINCT FROM [new_country_code, new_country_name] THEN 'country'
         WHEN place[3] IS DISTINCT FROM new_region THEN 'region'
         ELSE 'city' END AS change,
    place[1] AS country_code, place[2] AS country_name, place[3] AS region_name, place[4] AS city_name,
    new_country_code, new_country_name, new_region, new_city
FROM stored
LEFT JOIN located USING (ip)
WHERE place IS DISTINCT FROM [new_country_code, new_country_name, new_region, new_city]
