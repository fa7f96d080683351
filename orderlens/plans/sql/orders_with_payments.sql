SELECT *
FROM {{delivered_order_rows}}
LEFT JOIN order_payments_dataset USING (order_id)
