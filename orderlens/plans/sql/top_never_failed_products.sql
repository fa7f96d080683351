SELECT row_number() OVER (ORDER BY is_delivered DESC, product_id) - 1 AS position, *
FROM {{unranked_product_rates}}
WHERE is_failed = 0
QUALIFY position < 5
