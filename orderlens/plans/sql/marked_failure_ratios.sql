SELECT * REPLACE (if(is_delivered = 0 AND is_failed > 0, -1, failed_rate_pct) AS failed_rate_pct)
FROM {{product_failure_ratios}}
