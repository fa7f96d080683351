SELECT customer_unique_id,
       sum(if(purchase_date < '2024-10-01', paid, 0))::DOUBLE AS past_value,
       sum(if(purchase_date BETWEEN '2024-10-01' AND '2024-12-31', paid, 0))::DOUBLE AS actual_value
FROM {{dated_sales}}
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING min(purchase_date) < '2024-10-01'
