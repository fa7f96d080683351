SELECT max(avg_customer_value) AS max_avg_customer_value, max(customer_count) AS max_customer_count
FROM {{state_means_and_counts}}
