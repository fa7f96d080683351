-- The exported tables take the place of the stored ones.
WITH orders_dataset AS {{exported_orders}},
     order_payments_dataset AS {{exported_payments}},
     customers_dataset AS {{exported_customers}},
     order_items_dataset AS {{exported_items}},
     products_dataset AS {{exported_products}},
     product_category_name_translation AS {{exported_translation}}
SELECT 'customer_records' AS list_name, position, customer_id AS name,
       customer_lifetime_value AS value
FROM {{top_customer_records}}
UNION ALL
SELECT 'states', * FROM {{top_states_by_sales}}
UNION ALL
SELECT 'people', * FROM {{top_unique_customers}}
UNION ALL
SELECT 'failing', position, product_id, failed_rate_pct FROM {{top_failing_products}}
UNION ALL
SELECT 'never_failed', position, product_id, is_delivered FROM {{top_never_failed_products}}
UNION ALL
SELECT 'never_delivered', position, product_id, is_failed FROM {{top_never_delivered_products}}
