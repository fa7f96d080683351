SELECT order_id,
       order_status,
       if(order_status IN ('canceled', 'unavailable'), 1, 0)::BIGINT AS is_failed
FROM orders_dataset
