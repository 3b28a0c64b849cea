-- uses: dim_customer
SELECT 'admin' AS role, customer_id, customer_key, email_address FROM dim_customer
UNION ALL
SELECT 'viewer', customer_id, customer_key, CASE
    WHEN contains(email_address, '@') THEN regexp_replace(email_address, '(?s)^(?:(..).+|.*)(@[^@]*)$', '\1****\2')
    WHEN email_address IS NOT NULL THEN '****'
END
FROM dim_customer
