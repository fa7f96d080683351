SELECT seller_id, product_category_name_english, is_failed
FROM {{flagged_items}}
WHERE is_failed + is_delivered = 1
  AND seller_id IS NOT NULL
  AND product_category_name_english IS NOT NULL
