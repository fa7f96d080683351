SELECT row_number() OVER (ORDER BY failed_rate_pct, product_id) - 1 AS position, *
FROM {{unranked_product_rates}}
