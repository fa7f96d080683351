SELECT cell['customer_id'] AS customer_id,
       cell['customer_unique_id'] AS customer_unique_id,
       cell['customer_state'] AS customer_state
FROM {{archived_rows}}
WHERE source = 'dataset/customers_dataset'
