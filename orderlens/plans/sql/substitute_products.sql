WITH outcomes AS (
    SELECT product_id, bool_or(order_status IN ('canceled', 'unavailable')) AS has_failed
    FROM order_items_dataset JOIN orders_dataset USING (order_id)
    WHERE order_status IN ('canceled', 'unavailable', 'delivered')
    GROUP BY product_id
), prices AS (
    SELECT product_id, ln(max(price)::double) AS p
    FROM order_items_dataset WHERE price > 0 GROUP BY product_id
), listed AS (
    SELECT product_id,
           min(product_category_name_english) AS category,
           ln(max(product_weight_g) FILTER (product_weight_g > 0 AND isfinite(product_weight_g))) AS g,
           ln(max(product_length_cm) FILTER (product_length_cm > 0 AND isfinite(product_length_cm))) AS l,
           ln(max(product_height_cm) FILTER (product_height_cm > 0 AND isfinite(product_height_cm))) AS h,
           ln(max(product_width_cm) FILTER (product_width_cm > 0 AND isfinite(product_width_cm))) AS w
    FROM products_dataset LEFT JOIN product_category_name_translation USING (product_category_name)
    GROUP BY product_id
), points AS (
    FROM outcomes JOIN prices USING (product_id) JOIN listed USING (product_id)
    WHERE g + l + h + w IS NOT NULL
), pairs AS (
    SELECT a.product_id, category, b.product_id AS substitute_id,
           (a.p - b.p) ** 2 + (a.g - b.g) ** 2 + (a.l - b.l) ** 2 + (a.h - b.h) ** 2
               + (a.w - b.w) ** 2 AS square
    FROM points a JOIN points b USING (category)
    WHERE a.has_failed AND NOT b.has_failed
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY square, substitute_id) - 1 AS position,
       category, substitute_id, sqrt(square) AS distance
FROM pairs
QUALIFY position < 3
