SELECT * EXCLUDE (raw_value) FROM {{state_metrics_long}}
