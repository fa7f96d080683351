SELECT row_number() OVER (ORDER BY sales DESC, customer_state) - 1 AS position,
       customer_state,
       sales::DOUBLE AS payment_value
FROM (
    SELECT customer_state, coalesce(sum(payment_value), 0) AS sales
    FROM {{payment_facts}}
    WHERE customer_state IS NOT NULL
    GROUP BY ALL
)
