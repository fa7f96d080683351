WITH winners AS {{winning_updates}}
SELECT o.order_id, o.customer_id, coalesce(w.order_status, o.order_status) AS order_status,
       w.updated_at
FROM orders_dataset o
LEFT JOIN winners w ON w.order_id = o.order_id
UNION ALL
SELECT * FROM winners ANTI JOIN orders_dataset USING (order_id)
