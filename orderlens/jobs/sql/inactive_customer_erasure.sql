WITH inactive AS (
    SELECT customer_unique_id AS person
    FROM customers_dataset JOIN orders_dataset USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
    HAVING max(order_purchase_timestamp) < TIMESTAMP '2024-01-01'
), their_orders AS (
    SELECT order_id
    FROM inactive
    JOIN customers_dataset ON customer_unique_id = person
    JOIN orders_dataset USING (customer_id)
), texts_left AS (
    SELECT customer_id, count(*) AS review_texts
    FROM (FROM order_reviews_dataset ANTI JOIN their_orders USING (order_id))
    JOIN (SELECT DISTINCT customer_id, order_id FROM orders_dataset) USING (order_id)
    WHERE review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id,
       if(person IS NULL, customer_unique_id, NULL) AS customer_unique_id,
       if(person IS NULL, customer_zip_code_prefix, NULL) AS customer_zip_code_prefix,
       if(person IS NULL, customer_city, NULL) AS customer_city,
       customer_state,
       coalesce(review_texts, 0) AS review_texts
FROM customers_dataset
LEFT JOIN inactive ON customer_unique_id = person
LEFT JOIN texts_left USING (customer_id)
