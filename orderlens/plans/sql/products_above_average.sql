SELECT *, avg(failed_rate_pct) OVER () AS average_failure_rate
FROM {{unranked_product_rates}}
QUALIFY failed_rate_pct - average_failure_rate > 1e-9
