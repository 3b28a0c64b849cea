-- Sales lines with the buyer's place.
-- uses: dollar_sales, keyed_lookups, dim_location
SELECT dollar_sales.*, dim_location.*
FROM dollar_sales
LEFT JOIN (SELECT ip, max(location_key) AS listed_key FROM keyed_lookups GROUP BY ip) ON ip = ip_address
LEFT JOIN dim_location ON location_key = coalesce(
    listed_key, (SELECT min(location_key) FROM keyed_lookups WHERE list_count(place) = 0)
)
