SELECT order_id, order_status, if(order_status = 'delivered', 1, 0)::BIGINT AS is_delivered
FROM orders_dataset
