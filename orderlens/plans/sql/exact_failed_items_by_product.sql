SELECT product_id, count(*) AS is_failed
FROM {{orders_with_items}}
WHERE order_status IN ('canceled', 'unavailable') AND product_id IS NOT NULL
GROUP BY ALL
