SELECT grouping(customer_state, payment_type, purchase_year)::BIGINT AS total_level,
       customer_state,
       payment_type,
       purchase_year,
       coalesce(sum(payment_value), 0)::DOUBLE AS sales,
       count(DISTINCT customer_unique_id) AS customer_count
FROM (SELECT *, year(order_purchase_timestamp) AS purchase_year FROM {{payments_with_customers}})
WHERE customer_state IS NOT NULL
GROUP BY CUBE (customer_state, payment_type, purchase_year)
HAVING count(*) > 0
