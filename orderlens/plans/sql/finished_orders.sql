SELECT order_id, bool_or(order_status IN ('canceled', 'unavailable')) AS failed
FROM orders_dataset
WHERE order_id IS NOT NULL AND order_status IN ('canceled', 'unavailable', 'delivered')
GROUP BY ALL
