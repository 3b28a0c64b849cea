-- uses: dollar_sales, customer_email_history
SELECT
    event_id, cart_product_index, s.customer_id, past.version_no, past.email_address AS email_at_order,
    present.email_address AS current_email, sales_amount_usd
FROM dollar_sales AS s
LEFT JOIN customer_email_history AS past
    ON past.customer_id = s.customer_id AND past.valid_from <= event_timestamp AND event_timestamp < past.valid_to
LEFT JOIN customer_email_history AS present ON present.customer_id = s.customer_id AND present.is_current
WHERE s.customer_id <> ''
