SELECT *
FROM {{orders_with_payments}}
LEFT JOIN customers_dataset USING (customer_id)
