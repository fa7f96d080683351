SELECT review_id, order_id, (review_score <= 2)::BIGINT AS is_negative
FROM order_reviews_dataset
WHERE review_score BETWEEN 1 AND 5
  AND review_comment_message IS NOT NULL
  AND review_creation_date >= '2024-10-01'
