SELECT payment_type,
       coalesce(payment_installments > 1, false) AS in_installments,
       count(DISTINCT order_id) FILTER (failed) AS failed_orders,
       count(DISTINCT order_id) AS finished_orders,
       100 * failed_orders / finished_orders AS failed_pct,
       coalesce(sum(payment_value) FILTER (failed), 0)::DOUBLE AS paid_on_failed
FROM order_payments_dataset
JOIN {{finished_orders}} USING (order_id)
WHERE payment_type IS NOT NULL
GROUP BY payment_type, in_installments
