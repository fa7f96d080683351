SELECT *, if(is_delivered > 0, 100 * is_failed / is_delivered, 100 * sign(is_failed))
              AS failed_rate_pct
FROM {{product_outcome_counts}}
