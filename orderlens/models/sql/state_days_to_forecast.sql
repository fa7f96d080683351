WITH states AS (
    SELECT DISTINCT customer_state FROM {{daily_state_sales}} WHERE purchase_date < '2024-11-01'
), wanted AS (
    SELECT customer_state, DATE '2024-11-01' + unnest(range(28))::INT AS purchase_date FROM states
)
SELECT customer_state, purchase_date AS forecast_date, coalesce(sales, 0) AS actual_sales
FROM wanted
LEFT JOIN {{daily_state_sales}} USING (customer_state, purchase_date)
