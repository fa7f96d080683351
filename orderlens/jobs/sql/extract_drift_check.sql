WITH stored_columns AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE suffix(table_name, '_dataset') OR table_name = 'product_category_name_translation'
), fields AS (
    SELECT stored_columns.*, cell[column_name] AS field
    FROM {{archived_rows}} JOIN stored_columns ON source = 'dataset/' || table_name
), cells AS (
    SELECT table_name, column_name, data_type, true AS is_stored,
           if(data_type = 'DOUBLE' AND value IN ('nan', '-nan'), NULL, value) AS value
    FROM {{stored_cells}} JOIN stored_columns USING (table_name, column_name)
    UNION ALL
    SELECT table_name, column_name, data_type, false,
           if(CASE data_type
                  WHEN 'BIGINT' THEN regexp_full_match(field, '-?\d{1,18}')
                  WHEN 'DECIMAL(18,2)' THEN regexp_full_match(field, '-?\d{1,16}(\.\d\d?)?')
                  WHEN 'DOUBLE' THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  WHEN 'TIMESTAMP' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                  ELSE true
              END, field, NULL)
    FROM fields
), counts AS (
    SELECT table_name, column_name,
           if(data_type = 'VARCHAR', value, NULL) AS text,
           CASE data_type
               WHEN 'VARCHAR' THEN NULL
               WHEN 'TIMESTAMP' THEN epoch_us(try_cast(value AS timestamp))
               ELSE try_cast(value AS double)
           END AS number,
           count(*) FILTER (is_stored) AS before, count(*) FILTER (NOT is_stored) AS after
    FROM cells GROUP BY ALL
), gaps AS (
    SELECT table_name, column_name, text,
           abs(if(text IS NULL, sum(before) OVER so_far, before) / nullif(sum(before) OVER whole, 0)
               - if(text IS NULL, sum(after) OVER so_far, after) / nullif(sum(after) OVER whole, 0)) AS gap
    FROM counts WHERE text IS NOT NULL OR number IS NOT NULL
    WINDOW whole AS (PARTITION BY table_name, column_name),
           so_far AS (PARTITION BY table_name, column_name ORDER BY number)
), distances AS (
    SELECT table_name, column_name, if(count(text) = 0, max(gap), sum(gap) / 2) AS distance
    FROM gaps GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(before), 0)::bigint AS stored_rows,
       coalesce(sum(after), 0)::bigint AS extract_rows,
       coalesce(sum(before) FILTER (text IS NULL AND number IS NULL), 0)::bigint AS stored_nulls,
       coalesce(sum(after) FILTER (text IS NULL AND number IS NULL), 0)::bigint AS extract_nulls,
       any_value(distance) AS distance
FROM stored_columns
LEFT JOIN counts USING (table_name, column_name)
LEFT JOIN distances USING (table_name, column_name)
GROUP BY table_name, column_name
