SELECT customer_unique_id,
       count(DISTINCT customer_id) AS record_count,
       count(DISTINCT customer_state) AS state_count,
       count(DISTINCT order_id) AS order_count,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       first(customer_state ORDER BY order_purchase_timestamp DESC, customer_state)
           FILTER (order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL)
           AS latest_state
FROM customers_dataset
LEFT JOIN orders_dataset USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
