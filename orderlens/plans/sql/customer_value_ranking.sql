SELECT row_number() OVER best_first - 1 AS position,
       customer_unique_id,
       spend::DOUBLE AS customer_lifetime_value,
       (sum(spend) OVER best_first)::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (
    SELECT customer_unique_id, coalesce(sum(payment_value), 0) AS spend
    FROM {{payment_facts}}
    WHERE customer_unique_id IS NOT NULL
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY spend DESC, customer_unique_id)
