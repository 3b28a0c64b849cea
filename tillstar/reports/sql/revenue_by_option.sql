-- uses: dollar_sales
SELECT option_label, value_label, count(*) AS lines, sum(order_qty)::BIGINT AS units,
    sum(sales_amount_usd) AS revenue_usd
FROM (
    SELECT DISTINCT event_id, cart_product_index, order_qty, sales_amount_usd, chosen.option_label, chosen.value_label
    FROM (SELECT *, unnest(member.option) AS chosen FROM dollar_sales)
)
GROUP BY ALL
