SELECT * FROM {{unranked_product_rates}} WHERE is_failed = 0 AND is_delivered = 0
