SELECT file_path,
       record_number,
       CASE
           WHEN malformed THEN 'malformed'
           WHEN cell['order_id'] IS NULL THEN 'missing_order_id'
           WHEN NOT regexp_full_match(cell['payment_value'], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
               OR NOT regexp_full_match(cell['payment_sequential'], '-?[0-9]{1,18}')
               OR NOT regexp_full_match(cell['payment_installments'], '-?[0-9]{1,18}')
               THEN 'bad_number'
           WHEN cell['order_id'] NOT IN (
               SELECT order_id FROM orders_dataset WHERE order_id IS NOT NULL
           ) THEN 'unknown_order'
       END AS reason
FROM {{archived_records}}
WHERE source = 'incoming/order_payments_dataset' AND record_number > 0 AND reason IS NOT NULL
