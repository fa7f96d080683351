WITH counts AS (
    SELECT product_category_name_english,
           product_id,
           sum(is_failed)::BIGINT AS is_failed,
           sum(is_delivered)::BIGINT AS is_delivered
    FROM {{item_facts}}
    WHERE product_category_name_english IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       if(is_delivered > 0, 100 * is_failed / is_delivered, 100 * sign(is_failed))
           AS failed_rate_pct,
       avg(failed_rate_pct) OVER (PARTITION BY product_category_name_english)
           AS category_average_pct
FROM counts
QUALIFY failed_rate_pct - category_average_pct > 1e-9
