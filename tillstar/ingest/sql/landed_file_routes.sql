SELECT
    file_name,
    if(folder <> '' AND file_name LIKE '%.jsonl.gz', 'raw_' || folder, NULL) AS table_name,
    CASE WHEN folder = '' THEN 'unknown_folder' WHEN file_name NOT LIKE '%.jsonl.gz' THEN 'wrong_suffix' END AS problem,
    count(*) AS lines,
    sum(strlen(line) + 1)::BIGINT AS bytes
FROM (SELECT *, regexp_extract(file_name, '^raw/(event|ip_location|product)/', 1) AS folder FROM landing_lines)
GROUP BY ALL
