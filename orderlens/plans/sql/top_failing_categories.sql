SELECT * FROM {{category_failure_rates}} WHERE position < 5
