WITH waits AS (
    SELECT customer_state,
           order_purchase_timestamp::DATE AS opens,
           order_delivered_customer_date::DATE AS closes
    FROM orders_dataset
    JOIN customers_dataset USING (customer_id)
    WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND customer_state IS NOT NULL
      AND order_purchase_timestamp IS NOT NULL
      AND (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
), movements AS (
    SELECT customer_state, opens AS backlog_date, 1 AS step FROM waits
    UNION ALL
    SELECT customer_state, closes, -1 FROM waits WHERE closes IS NOT NULL
)
SELECT customer_state,
       backlog_date,
       count(*) FILTER (step > 0) AS opened,
       count(*) FILTER (step < 0) AS closed,
       (sum(sum(step)) OVER (PARTITION BY customer_state ORDER BY backlog_date))::BIGINT AS backlog
FROM movements
GROUP BY customer_state, backlog_date
