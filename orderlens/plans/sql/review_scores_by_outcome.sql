WITH latest AS (
    SELECT order_id,
           first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_score)
               AS score
    FROM order_reviews_dataset
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT CASE
           WHEN order_status IN ('canceled', 'unavailable') THEN 'failed'
           WHEN order_status IS DISTINCT FROM 'delivered' THEN 'other'
           WHEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
               THEN 'late'
           ELSE 'delivered'
       END AS outcome,
       count(*) FILTER (score = 1) AS score_1,
       count(*) FILTER (score = 2) AS score_2,
       count(*) FILTER (score = 3) AS score_3,
       count(*) FILTER (score = 4) AS score_4,
       count(*) FILTER (score = 5) AS score_5,
       avg(score) AS avg_score
FROM orders_dataset
JOIN latest USING (order_id)
GROUP BY ALL
