WITH counts AS (
    SELECT product_id, count(*) FILTER (failed) AS f, count(*) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_items_dataset)
    JOIN {{finished_orders}} USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id,
       f AS failed_orders,
       n AS finished_orders,
       100 * f / n AS failed_pct,
       100 * (f / n + 9 / (2 * n) - 3 * sqrt(f / n * (1 - f / n) / n + 9 / (4 * n * n)))
           / (1 + 9 / n) AS least_failed_pct,
       100 * sum(f) OVER () / sum(n) OVER () AS overall_failed_pct
FROM counts
QUALIFY least_failed_pct - overall_failed_pct > 1e-9
