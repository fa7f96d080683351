SELECT order_id, failed::BIGINT AS is_failed
FROM (
    SELECT order_id
    FROM orders_dataset
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING min(order_purchase_timestamp) >= '2024-10-01'
)
LEFT JOIN {{finished_orders}} USING (order_id)
