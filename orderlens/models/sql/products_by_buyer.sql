SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '2024-10-01' AS is_past
FROM {{delivered_order_rows}}
JOIN order_items_dataset USING (order_id)
JOIN customers_dataset USING (customer_id)
WHERE customer_unique_id IS NOT NULL
  AND product_id IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL
