SELECT row_number() OVER (ORDER BY payment_value DESC, order_id) - 1 AS position, *
FROM {{order_payment_totals}}
