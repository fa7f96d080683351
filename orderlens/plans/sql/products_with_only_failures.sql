SELECT * FROM {{product_outcome_counts}} WHERE is_delivered = 0 AND is_failed > 0
