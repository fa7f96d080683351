-- The exported tables take the place of the stored ones.
WITH orders_dataset AS {{exported_orders}},
     order_payments_dataset AS {{exported_payments}},
     customers_dataset AS {{exported_customers}},
     order_items_dataset AS {{exported_items}},
     products_dataset AS {{exported_products}},
     product_category_name_translation AS {{exported_translation}}
SELECT 'sales' AS list_name, position, customer_state AS name, payment_value AS value,
       NULL::BIGINT AS support
FROM {{top_states_by_sales}}
UNION ALL
SELECT 'customer_value', * FROM {{top_states_by_customer_value}}
UNION ALL
SELECT 'failure', position, product_category_name_english, failed_rate_pct, is_failed
FROM {{top_failing_categories}}
