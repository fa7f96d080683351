SELECT customer_unique_id,
       customer_lifetime_value,
       customer_lifetime_value / nullif(max(customer_lifetime_value) OVER (), 0)
           AS customer_lifetime_value_scaled
FROM {{customer_value_ranking}}
