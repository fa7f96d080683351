SELECT *,
       avg_customer_value / nullif(max(avg_customer_value) OVER (), 0) AS avg_customer_value_scaled,
       customer_count / max(customer_count) OVER () AS customer_count_scaled
FROM {{state_means_and_counts}}
