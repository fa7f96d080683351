SELECT customer_state, metric, scaled_value
FROM {{state_metrics_scaled}}
UNPIVOT INCLUDE NULLS (
    scaled_value FOR metric IN (avg_customer_value_scaled, customer_count_scaled)
)
