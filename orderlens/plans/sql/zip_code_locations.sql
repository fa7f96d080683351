WITH places AS (
    SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng
    FROM (SELECT DISTINCT * FROM {{valid_points}})
    GROUP BY ALL
), mentions AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
           trim(lower(strip_accents(geolocation_city)), ' ') AS city,
           count(*) AS uses
    FROM geolocation_dataset
    WHERE city != ''
    GROUP BY ALL
), cities AS (
    SELECT zip_code_prefix, first(city ORDER BY uses DESC, city) AS city FROM mentions GROUP BY ALL
)
SELECT * FROM places LEFT JOIN cities USING (zip_code_prefix)
