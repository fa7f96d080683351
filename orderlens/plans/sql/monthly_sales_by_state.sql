WITH months AS (
    SELECT customer_state,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           coalesce(sum(payment_value), 0) AS sales
    FROM {{payments_with_customers}}
    WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT m.customer_state,
       m.purchase_month,
       m.sales::DOUBLE AS sales,
       (sum(m.sales) OVER (PARTITION BY m.customer_state ORDER BY m.purchase_month))::DOUBLE
           AS running_sales,
       100 * (m.sales - p.sales)::DOUBLE / nullif(p.sales, 0)::DOUBLE AS growth_pct
FROM months m
LEFT JOIN months p
    ON p.customer_state = m.customer_state
    AND p.purchase_month + INTERVAL 1 MONTH = m.purchase_month
