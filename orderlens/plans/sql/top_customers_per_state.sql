SELECT customer_state,
       row_number() OVER (
           PARTITION BY customer_state ORDER BY customer_lifetime_value DESC, customer_unique_id
       ) - 1 AS position,
       customer_unique_id,
       customer_lifetime_value
FROM {{customer_lifetime_value}}
QUALIFY position < 5
