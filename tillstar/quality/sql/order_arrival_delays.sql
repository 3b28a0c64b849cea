-- uses: dollar_sales, distinct_events
SELECT
    *,
    sum(checkouts) OVER (PARTITION BY order_month ORDER BY days_late)
        / sum(checkouts) OVER (PARTITION BY order_month) AS share_within
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, greatest(export_date - order_date, 0)::INT AS days_late,
        count(DISTINCT event_id) AS checkouts, count(*) AS lines, sum(sales_amount_usd) AS revenue_usd
    FROM dollar_sales JOIN distinct_events USING (event_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
