SELECT * FROM {{sales_by_state}} WHERE position < 5
