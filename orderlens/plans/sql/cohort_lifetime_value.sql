WITH purchases AS (
    SELECT customer_unique_id,
           payment_value,
           date_trunc('month', order_purchase_timestamp)::DATE AS bought,
           min(bought) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM {{payments_with_customers}}
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases
    GROUP BY ALL
), activity AS (
    SELECT cohort_month,
           date_diff('month', cohort_month, bought) AS month_offset,
           count(DISTINCT customer_unique_id) AS active_customers,
           coalesce(sum(payment_value), 0) AS paid
    FROM purchases
    GROUP BY ALL
)
SELECT cohort_month, month_offset, cohort_size, active_customers,
       paid::DOUBLE AS sales,
       (sum(paid) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE / cohort_size
           AS value_per_customer
FROM activity
JOIN sizes USING (cohort_month)
