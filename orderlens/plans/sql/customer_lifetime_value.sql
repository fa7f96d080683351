SELECT customer_state,
       customer_unique_id,
       coalesce(sum(payment_value), 0)::DOUBLE AS customer_lifetime_value
FROM {{payment_facts}}
WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY ALL
