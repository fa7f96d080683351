SELECT 'Average Customer Lifetime Value by State' AS title, position, customer_state AS category,
       '' AS series, avg_customer_value AS value, NULL::DOUBLE AS reference_value
FROM {{customer_value_by_state}}
