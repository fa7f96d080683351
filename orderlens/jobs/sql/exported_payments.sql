SELECT * EXCLUDE (file_path, source)
FROM {{archived_payments}}
WHERE source = 'dataset/order_payments_dataset'
