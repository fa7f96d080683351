SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       geolocation_lat AS lat,
       geolocation_lng AS lng
FROM {{geolocation_without_nan}}
WHERE zip_code_prefix IS NOT NULL
  AND abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0)
