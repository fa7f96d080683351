-- Every CSV record of every archived file. Record 0 is the header.
WITH files AS (
    SELECT file_path,
           list_filter(
               regexp_extract_all(
                   regexp_replace(content, '^\x{FEFF}', '') || chr(10), '(?:[^"\n]|"[^"]*")*\n'
               ),
               lambda line: line NOT IN (chr(10), chr(13) || chr(10))
           ) AS lines
    FROM extract_files
), lines AS (
    SELECT file_path, generate_subscripts(lines, 1) - 1 AS record_number, unnest(lines) AS line
    FROM files
), records AS (
    SELECT file_path,
           record_number,
           list_transform(
               regexp_extract_all(regexp_replace(line, '\r?\n$', ','), '((?:[^",]|"[^"]*")*),', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
           ) AS fields
    FROM lines
)
SELECT file_path,
       regexp_extract(file_path, '^(\w+/\w+)-[0-9]+\.csv$', 1) AS source,
       r.record_number,
       h.fields AS header,
       len(r.fields) > len(h.fields) AS malformed,
       map(h.fields, list_transform(
           list_resize(r.fields, len(h.fields)),
           lambda field: if(
               list_contains(
                   ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'],
                   field
               ),
               NULL,
               field
           )
       )) AS cell
FROM records r
JOIN (SELECT * FROM records WHERE record_number = 0) h USING (file_path)
