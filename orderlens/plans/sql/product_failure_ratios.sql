SELECT *, 100 * is_failed / nullif(is_delivered, 0) AS failed_rate_pct
FROM {{product_outcome_counts}}
