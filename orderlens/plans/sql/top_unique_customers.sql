SELECT * EXCLUDE (cumulative_share) FROM {{customer_value_ranking}} WHERE position < 5
