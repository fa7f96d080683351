-- Every value of the nine stored tables, as text.
SELECT 'customers_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM customers_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'orders_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM orders_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_reviews_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM order_reviews_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product_category_name_translation' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM product_category_name_translation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'geolocation_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM geolocation_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_payments_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM order_payments_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'sellers_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM sellers_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_items_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM order_items_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::varchar FROM products_dataset)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
