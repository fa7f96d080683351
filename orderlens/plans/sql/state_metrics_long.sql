WITH states AS {{state_metrics_scaled}}
SELECT customer_state,
       'Avg Customer Value (scaled)' AS metric,
       avg_customer_value AS raw_value,
       avg_customer_value_scaled AS scaled_value
FROM states
UNION ALL
SELECT customer_state, 'Customer Count (scaled)', customer_count, customer_count_scaled FROM states
