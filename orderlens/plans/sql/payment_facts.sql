SELECT order_id, customer_id, payment_sequential, payment_value, customer_unique_id, customer_state
FROM {{payments_with_customers}}
