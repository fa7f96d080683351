-- NaN is told by its text: Parquet statistics omit it, and DuckDB may answer isnan() from them.
SELECT * REPLACE (
    if(geolocation_lat::VARCHAR LIKE '%nan', NULL, geolocation_lat) AS geolocation_lat,
    if(geolocation_lng::VARCHAR LIKE '%nan', NULL, geolocation_lng) AS geolocation_lng
)
FROM geolocation_dataset
