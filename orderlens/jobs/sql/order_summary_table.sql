WITH orders AS (
    SELECT order_id,
           coalesce(strftime(min(order_purchase_timestamp), '%Y-%m'), 'unknown') AS purchase_month,
           CASE
               WHEN bool_or(order_status IN ('canceled', 'unavailable')) THEN 'failed'
               WHEN bool_or(order_status = 'delivered') THEN 'delivered'
               ELSE 'other'
           END AS outcome
    FROM orders_dataset
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT orders.*,
       coalesce(item_count, 0) AS item_count,
       coalesce(items_total, 0)::DOUBLE AS items_total,
       coalesce(payment_count, 0) AS payment_count,
       coalesce(paid_total, 0)::DOUBLE AS paid_total
FROM orders
LEFT JOIN {{order_totals}} USING (order_id)
