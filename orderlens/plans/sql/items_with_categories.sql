SELECT *
FROM {{items_with_products}}
LEFT JOIN product_category_name_translation USING (product_category_name)
