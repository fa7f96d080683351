SELECT avg(failed_rate_pct) AS average_failure_rate FROM {{category_failure_rates}}
