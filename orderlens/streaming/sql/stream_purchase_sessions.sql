WITH purchases AS (
    SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp AS bought
    FROM orders_dataset
    JOIN customers_dataset USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL AND bought IS NOT NULL
), pauses AS (
    SELECT *, bought - lag(bought) OVER (PARTITION BY customer_unique_id ORDER BY bought) AS pause
    FROM purchases
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 30 MINUTES)
               OVER (PARTITION BY customer_unique_id ORDER BY bought) AS session_number
    FROM pauses
)
SELECT customer_unique_id, min(bought) AS session_start, max(bought) AS session_end,
       count(*) AS purchases
FROM numbered
GROUP BY customer_unique_id, session_number
