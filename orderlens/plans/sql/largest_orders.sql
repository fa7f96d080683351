SELECT * FROM {{orders_by_payment_total}} WHERE position < 5
