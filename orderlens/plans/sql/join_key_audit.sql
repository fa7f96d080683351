WITH lefts (name, id) AS (
    SELECT 'orders_payments', order_id FROM orders_dataset
    UNION ALL SELECT 'orders_items', order_id FROM orders_dataset
    UNION ALL SELECT 'orders_customers', customer_id FROM orders_dataset
    UNION ALL SELECT 'items_products', product_id FROM order_items_dataset
    UNION ALL SELECT 'products_translation', product_category_name FROM products_dataset
), rights (name, id) AS (
    SELECT 'orders_payments', order_id FROM order_payments_dataset
    UNION ALL SELECT 'orders_items', order_id FROM order_items_dataset
    UNION ALL SELECT 'orders_customers', customer_id FROM customers_dataset
    UNION ALL SELECT 'items_products', product_id FROM products_dataset
    UNION ALL SELECT 'products_translation', product_category_name
              FROM product_category_name_translation
), findings (name, kind) AS (
    SELECT name, 'left' FROM lefts
    UNION ALL SELECT name, 'null' FROM lefts WHERE id IS NULL
    UNION ALL SELECT name, 'lost' FROM lefts ANTI JOIN rights USING (name, id) WHERE id IS NOT NULL
    UNION ALL SELECT name, 'unused' FROM rights ANTI JOIN lefts USING (name, id)
    UNION ALL SELECT name, 'repeated' FROM rights GROUP BY name, id HAVING count(id) > 1
    UNION ALL SELECT name, 'joined' FROM lefts LEFT JOIN rights USING (name, id)
)
SELECT name AS join_name,
       count(*) FILTER (kind = 'left') AS left_rows,
       count(*) FILTER (kind = 'null') AS left_null_keys,
       count(*) FILTER (kind = 'lost') AS left_unmatched,
       count(*) FILTER (kind = 'unused') AS right_unmatched,
       count(*) FILTER (kind = 'repeated') AS right_repeated_keys,
       count(*) FILTER (kind = 'joined') AS joined_rows
FROM (
    VALUES ('orders_payments'), ('orders_items'), ('orders_customers'), ('items_products'),
           ('products_translation')
) joins (name)
LEFT JOIN findings USING (name)
GROUP BY ALL
