SELECT * EXCLUDE (position)
FROM {{category_failure_rates}}
WHERE failed_rate_pct - {{average_failure_rate}} > 1e-9
