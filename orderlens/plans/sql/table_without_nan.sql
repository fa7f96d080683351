-- NaN is told by its text: Parquet statistics omit it, and DuckDB may answer isnan() from them.
SELECT * REPLACE (
    if(product_weight_g::VARCHAR LIKE '%nan', NULL, product_weight_g) AS product_weight_g,
    if(product_length_cm::VARCHAR LIKE '%nan', NULL, product_length_cm) AS product_length_cm,
    if(product_height_cm::VARCHAR LIKE '%nan', NULL, product_height_cm) AS product_height_cm,
    if(product_width_cm::VARCHAR LIKE '%nan', NULL, product_width_cm) AS product_width_cm
)
FROM products_dataset
