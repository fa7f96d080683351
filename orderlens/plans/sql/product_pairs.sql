WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items_dataset)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS pair_orders,
       a.orders AS orders_a,
       b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.orders * b.orders) AS lift
FROM lines a
JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
