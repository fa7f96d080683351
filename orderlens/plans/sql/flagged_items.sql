SELECT *,
       if(order_status IN ('canceled', 'unavailable'), 1, 0)::BIGINT AS is_failed,
       if(order_status = 'delivered', 1, 0)::BIGINT AS is_delivered
FROM {{items_with_categories}}
