SELECT product_id, sum(is_failed)::BIGINT AS is_failed, sum(is_delivered)::BIGINT AS is_delivered
FROM {{item_facts}}
WHERE product_id IS NOT NULL
GROUP BY ALL
