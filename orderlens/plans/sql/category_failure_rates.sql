WITH counts AS (
    SELECT product_category_name_english,
           sum(is_failed)::BIGINT AS is_failed,
           sum(is_delivered)::BIGINT AS is_delivered
    FROM {{item_facts}}
    WHERE product_category_name_english IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT *, if(is_delivered > 0, 100 * is_failed / is_delivered, 100 * sign(is_failed))
                  AS failed_rate_pct
    FROM counts
)
SELECT row_number() OVER (ORDER BY failed_rate_pct DESC, product_category_name_english) - 1
           AS position,
       *
FROM rates
