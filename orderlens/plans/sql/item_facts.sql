SELECT order_id, order_status, order_item_id, product_id, product_category_name,
       product_category_name_english, is_failed, is_delivered
FROM {{flagged_items}}
