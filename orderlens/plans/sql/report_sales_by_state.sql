SELECT 'Total Sales by State' AS title, position, customer_state AS category, '' AS series,
       payment_value AS value, NULL::DOUBLE AS reference_value
FROM {{sales_by_state}}
