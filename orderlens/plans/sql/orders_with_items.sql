SELECT *
FROM orders_dataset
LEFT JOIN order_items_dataset USING (order_id)
