SELECT customer_id, coalesce(sum(payment_value), 0)::DOUBLE AS customer_lifetime_value
FROM {{orders_with_payments}}
WHERE customer_id IS NOT NULL
GROUP BY ALL
