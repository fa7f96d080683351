SELECT cell['order_id'] AS order_id,
       cell['order_item_id'] AS order_item_id,
       cell['product_id'] AS product_id
FROM {{archived_rows}}
WHERE source = 'dataset/order_items_dataset'
