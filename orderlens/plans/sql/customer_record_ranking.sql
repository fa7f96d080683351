SELECT row_number() OVER (ORDER BY customer_lifetime_value DESC, customer_id) - 1 AS position, *
FROM {{customer_record_values}}
