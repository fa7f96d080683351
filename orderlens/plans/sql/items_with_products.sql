SELECT *
FROM {{orders_with_items}}
LEFT JOIN products_dataset USING (product_id)
