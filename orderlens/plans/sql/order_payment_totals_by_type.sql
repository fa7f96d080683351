SELECT order_id, payment_type, coalesce(sum(payment_value), 0)::DOUBLE AS payment_value
FROM order_payments_dataset
WHERE order_id IS NOT NULL AND payment_type IS NOT NULL
GROUP BY order_id, payment_type
