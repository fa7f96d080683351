-- A first run, which numbers each dimension's ids in their order.
WITH customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS key, customer_id, min(customer_state) AS state
    FROM customers_dataset WHERE customer_id IS NOT NULL GROUP BY customer_id
), products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS key, product_id,
           min(product_category_name_english) AS category
    FROM products_dataset LEFT JOIN product_category_name_translation USING (product_category_name)
    WHERE product_id IS NOT NULL GROUP BY product_id
), sellers AS (
    SELECT row_number() OVER (ORDER BY seller_id) AS key, seller_id, min(seller_state) AS state
    FROM sellers_dataset WHERE seller_id IS NOT NULL GROUP BY seller_id
), order_summaries AS (
    SELECT order_id, min(customer_id) AS customer_id,
           min(order_purchase_timestamp)::date AS purchase_date,
           CASE WHEN bool_or(order_status IN ('canceled', 'unavailable')) THEN 'failed'
                WHEN bool_or(order_status = 'delivered') THEN 'delivered' END AS outcome
    FROM orders_dataset GROUP BY order_id
), facts AS (
    SELECT 'item' AS fact, order_id, product_id, seller_id, price AS amount FROM order_items_dataset
    UNION ALL
    SELECT 'payment', order_id, NULL, NULL, payment_value FROM order_payments_dataset
)
SELECT fact, order_id, purchase_date, coalesce(outcome, 'other') AS outcome,
       coalesce(c.key, 0) AS customer_key, c.customer_id, c.state AS customer_state,
       coalesce(p.key, 0) AS product_key, p.product_id, category,
       coalesce(s.key, 0) AS seller_key, s.seller_id, s.state AS seller_state,
       amount
FROM facts f
LEFT JOIN order_summaries o USING (order_id)
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = f.product_id
LEFT JOIN sellers s ON s.seller_id = f.seller_id
