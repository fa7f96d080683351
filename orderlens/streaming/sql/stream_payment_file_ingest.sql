SELECT file_path, count(*) AS row_count, coalesce(sum(payment_value), 0)::DOUBLE AS payment_value
FROM {{archived_payments}}
WHERE source = 'incoming/order_payments_dataset'
GROUP BY file_path
