SELECT customer_state,
       customer_unique_id,
       count(*) AS payment_count,
       coalesce(sum(payment_value), 0)::DOUBLE AS customer_lifetime_value
FROM order_payments_dataset
JOIN {{delivered_order_rows}} USING (order_id)
JOIN customers_dataset USING (customer_id)
WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY ALL
