SELECT cell['order_id'] AS order_id,
       cell['customer_id'] AS customer_id,
       cell['order_status'] AS order_status,
       cell['order_purchase_timestamp'] AS order_purchase_timestamp,
       cell['order_approved_at'] AS order_approved_at,
       cell['order_delivered_carrier_date'] AS order_delivered_carrier_date,
       cell['order_delivered_customer_date'] AS order_delivered_customer_date,
       cell['order_estimated_delivery_date'] AS order_estimated_delivery_date
FROM {{archived_rows}}
WHERE source = 'dataset/orders_dataset'
