WITH columns AS (
    SELECT table_name,
           column_name,
           CASE
               WHEN count(value) = 0 THEN 'double'
               WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
               WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                   THEN 'double'
               WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
               ELSE 'string'
           END AS inferred_type,
           count(value) AS value_count,
           min(try_cast(value AS DOUBLE)) AS low,
           max(try_cast(value AS DOUBLE)) AS high
    FROM {{exported_cells}}
    GROUP BY table_name, column_name
)
SELECT * EXCLUDE (low, high),
       if(inferred_type IN ('bigint', 'double'), low, NULL) AS min_value,
       if(inferred_type IN ('bigint', 'double'), high, NULL) AS max_value
FROM columns
