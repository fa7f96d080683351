SELECT row_number() OVER (ORDER BY avg_customer_value DESC, customer_state) - 1 AS position, *
FROM {{state_means_and_counts}}
