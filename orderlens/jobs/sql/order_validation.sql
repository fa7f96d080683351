SELECT order_id,
       customer_id,
       order_status,
       CASE
           WHEN order_id IS NULL OR customer_id IS NULL THEN 'missing_key'
           WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'conflicting_versions'
           WHEN coalesce(order_status, '') NOT IN (
               'created', 'approved', 'processing', 'shipped', 'delivered', 'canceled',
               'unavailable'
           ) THEN 'unknown_status'
           WHEN customer_id NOT IN (
               SELECT customer_id FROM customers_dataset WHERE customer_id IS NOT NULL
           ) THEN 'unknown_customer'
           WHEN order_purchase_timestamp IS NULL
               OR (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
               THEN 'missing_time'
           WHEN times != list_sort(times) THEN 'time_order'
           ELSE 'ok'
       END AS verdict,
       copies
FROM (
    SELECT *,
           list_filter(
               [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                order_delivered_customer_date],
               lambda moment: moment IS NOT NULL
           ) AS times
    FROM (SELECT *, count(*) AS copies FROM orders_dataset GROUP BY ALL)
)
