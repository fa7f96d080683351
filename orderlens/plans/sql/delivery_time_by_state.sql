WITH deliveries AS (
    SELECT customer_state,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
               AS duration,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM {{delivered_order_rows}}
    JOIN customers_dataset USING (customer_id)
    WHERE customer_state IS NOT NULL AND duration >= 0
)
SELECT customer_state,
       count(*) AS deliveries,
       avg(duration) AS avg_days,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_days,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (late) AS late_deliveries
FROM deliveries
GROUP BY customer_state
