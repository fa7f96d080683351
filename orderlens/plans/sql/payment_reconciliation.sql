SELECT order_id,
       CASE
           WHEN payment_count = 0 THEN 'no_payments'
           WHEN item_count = 0 THEN 'no_items'
           WHEN t.paid_total - t.items_total > 0.01 THEN 'overpaid'
           WHEN t.paid_total - t.items_total < -0.01 THEN 'underpaid'
       END AS finding,
       t.items_total::DOUBLE AS items_total,
       t.paid_total::DOUBLE AS paid_total,
       (t.paid_total - t.items_total)::DOUBLE AS difference
FROM {{order_totals}} t
WHERE finding IS NOT NULL
