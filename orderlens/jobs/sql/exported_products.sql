SELECT cell['product_id'] AS product_id, cell['product_category_name'] AS product_category_name
FROM {{archived_rows}}
WHERE source = 'dataset/products_dataset'
