WITH sold AS (
    SELECT * FROM {{orders_with_items}} WHERE seller_id IS NOT NULL
), counts AS (
    SELECT seller_id,
           count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS is_failed,
           count(*) FILTER (order_status = 'delivered') AS is_delivered,
           coalesce(sum(price) FILTER (order_status = 'delivered'), 0)::DOUBLE AS delivered_revenue
    FROM sold
    GROUP BY ALL
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold)
    JOIN order_reviews_dataset USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
), states AS (
    SELECT seller_id, min(seller_state) AS seller_state FROM sellers_dataset GROUP BY ALL
)
SELECT seller_id, seller_state, is_failed, is_delivered,
       if(is_delivered > 0, 100 * is_failed / is_delivered, 100 * sign(is_failed))
           AS failed_rate_pct,
       delivered_revenue, avg_review_score
FROM counts
LEFT JOIN scores USING (seller_id)
LEFT JOIN states USING (seller_id)
