SELECT order_id,
       count(charged) AS item_count,
       coalesce(sum(charged), 0) AS items_total,
       count(paid) AS payment_count,
       coalesce(sum(paid), 0) AS paid_total
FROM (
    SELECT order_id, coalesce(price, 0)::DECIMAL(20, 2) + coalesce(freight_value, 0) AS charged
    FROM order_items_dataset
    UNION ALL BY NAME
    SELECT order_id, coalesce(payment_value, 0) AS paid FROM order_payments_dataset
)
WHERE order_id IS NOT NULL
GROUP BY ALL
