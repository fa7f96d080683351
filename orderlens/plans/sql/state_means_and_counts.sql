SELECT customer_state,
       (100 * coalesce(sum(payment_value), 0))::DOUBLE / (100 * count(DISTINCT customer_unique_id))
           AS avg_customer_value,
       count(DISTINCT customer_unique_id) AS customer_count
FROM {{payment_facts}}
WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY ALL
