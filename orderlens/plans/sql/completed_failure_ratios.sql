SELECT *, is_delivered = 0 AS by_convention FROM {{unranked_product_rates}}
