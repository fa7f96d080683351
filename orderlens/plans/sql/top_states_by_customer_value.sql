SELECT * FROM {{customer_value_by_state}} WHERE position < 5
