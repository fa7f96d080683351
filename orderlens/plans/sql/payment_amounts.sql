SELECT order_id, payment_value FROM order_payments_dataset
