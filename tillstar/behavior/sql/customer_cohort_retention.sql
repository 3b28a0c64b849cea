WITH weeks AS (
    SELECT DISTINCT user_id_db, date_trunc('week', make_timestamp(time_stamp * 1000000))::DATE AS monday
    FROM raw_event
    WHERE collection = 'checkout_success' AND time_stamp IS NOT NULL AND user_id_db <> ''
), counts AS (
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(*) AS customers
    FROM (SELECT *, min(monday) OVER (PARTITION BY user_id_db) AS cohort_week FROM weeks)
    GROUP BY ALL
)
SELECT counts.*, cohort_size, customers / cohort_size AS retention
FROM counts
JOIN (SELECT cohort_week, customers AS cohort_size FROM counts WHERE weeks_since = 0) USING (cohort_week)
