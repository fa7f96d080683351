SELECT row_number() OVER (ORDER BY is_failed DESC, product_id) - 1 AS position, *
FROM {{unranked_product_rates}}
WHERE is_delivered = 0
QUALIFY position < 5
