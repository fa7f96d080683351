WITH places AS (
    SELECT zip_code_prefix, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng
    FROM {{valid_points}}
    GROUP BY ALL
), shipments AS (
    SELECT order_status,
           freight_value,
           sin(c.lat) * sin(s.lat) + cos(c.lat) * cos(s.lat) * cos(c.lng - s.lng) AS cosine
    FROM orders_dataset
    JOIN order_items_dataset USING (order_id)
    LEFT JOIN customers_dataset USING (customer_id)
    LEFT JOIN sellers_dataset USING (seller_id)
    LEFT JOIN places c ON c.zip_code_prefix = customer_zip_code_prefix
    LEFT JOIN places s ON s.zip_code_prefix = seller_zip_code_prefix
), bands AS (
    SELECT if(cosine IS NULL, -1,
              250 * floor(6371 * acos(greatest(-1, least(cosine, 1))) / 250))::BIGINT AS band_km,
           count(*) AS item_rows,
           avg(freight_value) AS avg_freight,
           count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS is_failed,
           count(*) FILTER (order_status = 'delivered') AS is_delivered
    FROM shipments
    GROUP BY ALL
)
SELECT *, if(is_delivered > 0, 100 * is_failed / is_delivered, 100 * sign(is_failed))
              AS failed_rate_pct
FROM bands
