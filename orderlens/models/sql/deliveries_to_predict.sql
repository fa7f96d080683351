SELECT order_id,
       (epoch_us(min(order_delivered_customer_date)) - epoch_us(min(order_purchase_timestamp)))
           / 86400e6 AS actual_days
FROM {{delivered_order_rows}}
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING actual_days >= 0 AND min(order_purchase_timestamp) >= '2024-10-01'
