SELECT list(DISTINCT product_category_name_english) AS categories
FROM order_items_dataset
JOIN products_dataset USING (product_id)
JOIN product_category_name_translation USING (product_category_name)
WHERE order_id IS NOT NULL
GROUP BY order_id
