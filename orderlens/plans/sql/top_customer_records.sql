SELECT * FROM {{customer_record_ranking}} WHERE position < 5
