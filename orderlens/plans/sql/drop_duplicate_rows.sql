SELECT DISTINCT * FROM {{geolocation_without_nan}}
