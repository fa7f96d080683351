SELECT customer_state, purchase_date, sum(paid)::DOUBLE AS sales
FROM {{dated_sales}}
WHERE customer_state IS NOT NULL
GROUP BY ALL
