WITH sales_now AS (
    SELECT customer_state, sum(payment_value)::DOUBLE AS payment_value
    FROM {{order_status_upsert}}
    LEFT JOIN order_payments_dataset USING (order_id)
    JOIN customers_dataset USING (customer_id)
    WHERE order_status = 'delivered' AND customer_state IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state,
       coalesce(earlier.payment_value, 0) AS sales_before,
       coalesce(sales_now.payment_value, 0) AS sales_after
FROM {{sales_by_state}} earlier
FULL JOIN sales_now USING (customer_state)
