SELECT order_status,
       count(DISTINCT order_row) AS order_rows,
       count(p.order_id) AS payment_rows,
       coalesce(sum(p.payment_value), 0)::DOUBLE AS payment_value
FROM (SELECT *, row_number() OVER () AS order_row FROM orders_dataset) o
LEFT JOIN order_payments_dataset p ON p.order_id = o.order_id
GROUP BY order_status
