WITH counts AS (
    SELECT customer_state,
           product_category_name_english,
           sum(is_failed)::BIGINT AS is_failed,
           sum(is_delivered)::BIGINT AS is_delivered
    FROM {{flagged_items}}
    JOIN customers_dataset USING (customer_id)
    WHERE customer_state IS NOT NULL AND product_category_name_english IS NOT NULL
    GROUP BY product_category_name_english, ROLLUP (customer_state)
), rates AS (
    SELECT *, if(is_delivered > 0, 100 * is_failed / is_delivered, 100 * sign(is_failed))
                  AS failed_rate_pct
    FROM counts
)
SELECT here.*, overall.failed_rate_pct AS category_rate_pct
FROM rates here
JOIN rates overall USING (product_category_name_english)
WHERE overall.customer_state IS NULL AND here.failed_rate_pct - overall.failed_rate_pct > 1e-9
