-- One row per header name of every record of the full export.
SELECT source[9:] AS table_name,
       column_name,
       record_number > 0 AS is_row,
       if(is_row, cell[column_name], NULL) AS value
FROM (SELECT *, unnest(header) AS column_name FROM {{archived_records}} WHERE NOT malformed)
WHERE source[:8] = 'dataset/'
  AND table_name IN (
      'customers_dataset', 'orders_dataset', 'order_reviews_dataset',
      'product_category_name_translation', 'geolocation_dataset', 'order_payments_dataset',
      'sellers_dataset', 'order_items_dataset', 'products_dataset'
  )
