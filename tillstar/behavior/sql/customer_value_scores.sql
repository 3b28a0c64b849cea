-- uses: dollar_sales
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY checkouts) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue_usd) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT
        customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(DISTINCT event_id) AS checkouts, coalesce(sum(sales_amount_usd), 0) AS revenue_usd
    FROM dollar_sales
    WHERE order_date IS NOT NULL AND customer_id <> ''
    GROUP BY customer_id
)
