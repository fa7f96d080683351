WITH charged AS (
    SELECT coalesce(name, '(unknown)') AS category,
           failed,
           coalesce(price, 0)::DECIMAL(20, 2) + coalesce(freight_value, 0) AS amount
    FROM order_items_dataset
    JOIN {{finished_orders}} USING (order_id)
    LEFT JOIN {{main_categories}} USING (product_id)
), totals AS (
    SELECT category,
           count(*) FILTER (failed) AS failed_items,
           sum(if(failed, amount, 0)) AS lost,
           sum(amount) AS ordered
    FROM charged
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY lost DESC, category) - 1 AS position,
       category,
       failed_items,
       lost::DOUBLE AS lost_value,
       ordered::DOUBLE AS ordered_value,
       100 * lost::DOUBLE / nullif(ordered, 0) AS lost_pct
FROM totals
