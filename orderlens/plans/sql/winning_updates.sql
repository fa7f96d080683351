SELECT order_id, min(customer_id) OVER (PARTITION BY order_id) AS customer_id, order_status,
       updated_at
FROM {{usable_updates}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
