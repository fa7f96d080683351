WITH steps AS (
    SELECT order_status AS from_status,
           lead(order_status) OVER (PARTITION BY order_id ORDER BY version) AS to_status,
           (epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS stay
    FROM {{order_status_history}}
)
SELECT from_status,
       to_status,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(stay) AS avg_hours
FROM steps
GROUP BY from_status, to_status
