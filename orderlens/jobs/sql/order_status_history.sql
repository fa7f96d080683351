WITH starts AS (
    SELECT *
    FROM {{usable_updates}}
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id)
)
SELECT order_id,
       row_number() OVER runs AS version,
       order_status,
       updated_at AS valid_from,
       lead(updated_at) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY order_id ORDER BY updated_at, update_id)
