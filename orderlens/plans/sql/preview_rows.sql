SELECT row_number() OVER (
           ORDER BY customer_id NULLS LAST, customer_unique_id NULLS LAST,
                    customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST,
                    customer_state NULLS LAST
       ) - 1 AS position,
       *
FROM customers_dataset
QUALIFY position < 5
