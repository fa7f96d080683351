SELECT file_path[9:] AS file_name,
       generate_subscripts(header, 1) - 1 AS position,
       unnest(header) AS column_name
FROM {{archived_records}}
WHERE record_number = 0 AND regexp_full_match(file_path, 'dataset/[^/]*\.csv')
