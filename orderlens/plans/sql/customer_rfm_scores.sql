WITH people AS (
    SELECT customer_unique_id,
           max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE)
               AS recency_days,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(payment_value), 0)::DOUBLE AS customer_lifetime_value
    FROM {{payments_with_customers}}
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY customer_lifetime_value) - 1) // count(*) OVER () AS m_score
FROM people
