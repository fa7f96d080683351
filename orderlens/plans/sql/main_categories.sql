SELECT product_id, min(product_category_name_english) AS name
FROM products_dataset
JOIN product_category_name_translation USING (product_category_name)
GROUP BY ALL
