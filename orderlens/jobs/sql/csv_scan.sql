SELECT cell['review_id'] AS review_id,
       cell['order_id'] AS order_id,
       try_cast(regexp_extract(cell['review_score'], '^-?[0-9]{1,18}$') AS BIGINT) AS review_score,
       cell['review_comment_title'] AS review_comment_title,
       cell['review_comment_message'] AS review_comment_message,
       cell['review_creation_date'] AS review_creation_date,
       cell['review_answer_timestamp'] AS review_answer_timestamp
FROM {{archived_rows}}
WHERE source = 'dataset/order_reviews_dataset'
