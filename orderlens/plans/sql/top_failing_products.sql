SELECT * FROM {{product_failure_rates}} WHERE position < 5
