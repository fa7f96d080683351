WITH paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0)::DOUBLE AS amount
    FROM (SELECT DISTINCT order_id FROM {{delivered_order_rows}} WHERE order_id IS NOT NULL)
    LEFT JOIN order_payments_dataset USING (order_id)
    GROUP BY ALL
), shares AS (
    SELECT order_id, name, price::DOUBLE / sum(price) OVER (PARTITION BY order_id) AS part
    FROM order_items_dataset
    LEFT JOIN {{main_categories}} USING (product_id)
    WHERE price > 0
)
SELECT coalesce(name, '(unknown)') AS category, sum(amount * coalesce(part, 1)) AS sales
FROM paid
LEFT JOIN shares USING (order_id)
GROUP BY ALL
