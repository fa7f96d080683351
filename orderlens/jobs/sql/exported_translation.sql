SELECT cell['product_category_name'] AS product_category_name,
       cell['product_category_name_english'] AS product_category_name_english
FROM {{archived_rows}}
WHERE source = 'dataset/product_category_name_translation'
