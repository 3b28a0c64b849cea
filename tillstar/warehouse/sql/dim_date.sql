SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, year(d)::INT AS year_number,
    quarter(d)::INT AS quarter_number, month(d)::INT AS month_number, monthname(d) AS month_name,
    day(d)::INT AS day_number, dayname(d) AS weekday_name, isodow(d) > 5 AS is_weekend
FROM (SELECT make_timestamp(time_stamp * 1000000)::DATE AS d FROM raw_event
    UNION SELECT rate_month FROM exchange_rate_monthly)
WHERE d IS NOT NULL
