SELECT 'Categories Above Avg Failure Rate (' || round(mean::DECIMAL(38, 10), 2) || '%)' AS title,
       row_number() OVER (ORDER BY failed_rate_pct, product_category_name_english) - 1 AS position,
       product_category_name_english AS category,
       '' AS series,
       failed_rate_pct AS value,
       mean AS reference_value
FROM (SELECT *, {{average_failure_rate}} AS mean FROM {{categories_above_average}})
