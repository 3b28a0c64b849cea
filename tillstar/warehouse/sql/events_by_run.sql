-- Each event with the first of the three default runs that sees it.
-- uses: distinct_events
SELECT *, CASE WHEN export_date < DATE '2024-01-01' THEN 1 WHEN export_date < DATE '2024-02-01' THEN 2 ELSE 3 END AS run
FROM distinct_events
