SELECT DISTINCT
       customer_state,
       purchase_date,
       count(DISTINCT customer_unique_id) OVER (
           PARTITION BY customer_state ORDER BY purchase_date RANGE INTERVAL 29 DAYS PRECEDING
       ) AS active_customers
FROM {{dated_sales}}
WHERE customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
