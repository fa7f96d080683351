SELECT customer_unique_id,
       customer_state,
       order_purchase_timestamp::DATE AS purchase_date,
       coalesce(payment_value, 0) AS paid
FROM {{payments_with_customers}}
WHERE order_purchase_timestamp IS NOT NULL
