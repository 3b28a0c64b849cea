WITH paths AS (
    SELECT DISTINCT
        current_url AS url,
        regexp_replace(regexp_extract(current_url, '^[^?#]*'), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '') AS path
    FROM raw_event
    WHERE current_url IS NOT NULL
), segments AS (
    SELECT url, regexp_replace(split(rtrim(path, '/'), '/')[-1], '(?i)\.html?$', '') AS segment FROM paths
), runs AS (
    SELECT url, regexp_extract_all(trim(regexp_replace(segment, '[-_\t-\r\x{85}\p{Z}]+', ' ', 'g')),
        '\pL+|\PL+') AS parts
    FROM segments
)
SELECT url, nullif(array_to_string([upper(part[1]) || lower(part[2:]) FOR part IN parts], ''), '') AS slug_name
FROM runs
