WITH counts AS (
    SELECT DISTINCT
           product_category_name_english,
           order_purchase_timestamp::DATE AS purchase_date,
           (sum(is_failed) OVER recent)::BIGINT AS is_failed,
           (sum(is_delivered) OVER recent)::BIGINT AS is_delivered
    FROM {{flagged_items}}
    WHERE product_category_name_english IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    WINDOW recent AS (
        PARTITION BY product_category_name_english
        ORDER BY order_purchase_timestamp::DATE
        RANGE INTERVAL 27 DAYS PRECEDING
    )
)
SELECT *, if(is_delivered > 0, 100 * is_failed / is_delivered, 100 * sign(is_failed))
              AS failed_rate_pct
FROM counts
