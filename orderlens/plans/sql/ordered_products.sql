SELECT DISTINCT product_id
FROM order_items_dataset
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
