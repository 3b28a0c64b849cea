-- uses: product_totals
SELECT (row_number() OVER (ORDER BY units DESC NULLS LAST, product_id))::INT AS position, *
FROM product_totals
QUALIFY position <= 10
