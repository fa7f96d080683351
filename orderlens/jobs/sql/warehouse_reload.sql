WITH tables AS (
    SELECT source[9:] AS table_name, count(*) AS stored
    FROM {{archived_rows}}
    WHERE source[:8] = 'dataset/'
    GROUP BY ALL
)
SELECT table_name,
       column_name,
       coalesce(stored, 0) AS row_count,
       row_count - count(value) AS null_count
FROM {{exported_cells}}
LEFT JOIN tables USING (table_name)
GROUP BY table_name, column_name, stored
