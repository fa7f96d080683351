SELECT 'Avg Customer Value and Customer Count by State (Scaled)' AS title, position,
       customer_state AS category, metric AS series, scaled_value AS value,
       NULL::DOUBLE AS reference_value
FROM {{state_metrics_long}}
JOIN {{customer_value_by_state}} USING (customer_state)
