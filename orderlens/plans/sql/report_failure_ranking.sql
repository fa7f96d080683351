SELECT 'Product Categories with Above Average Failure Rate '
           || round(reference_value::DECIMAL(38, 10), 2) || '%' AS title,
       row_number() OVER (ORDER BY value DESC, category) - 1 AS position,
       category,
       value,
       reference_value
FROM {{report_failure_threshold}}
