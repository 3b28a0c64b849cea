-- uses: export_unique_ips
WITH numbered AS (
    SELECT ip, CASE
        WHEN regexp_full_match(ip, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})') AND list_max(o) <= 255
        THEN ((o[1]::BIGINT * 256 + o[2]) * 256 + o[3]) * 256 + o[4]
    END AS number
    FROM (SELECT ip, [try_cast(part AS SMALLINT) FOR part IN split(ip, '.')] AS o FROM export_unique_ips)
)
SELECT
    ip, country_code, country_name, region, city,
    CASE WHEN number IS NULL THEN 'invalid_address' WHEN range_id IS NULL THEN 'not_found' END AS error
FROM numbered
LEFT JOIN ip_ranges ON number BETWEEN start_num AND end_num
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY range_id) = 1
