SELECT * FROM order_payments_dataset
UNION ALL
SELECT * EXCLUDE (file_path, source)
FROM {{archived_payments}}
WHERE source = 'incoming/order_payments_dataset'
