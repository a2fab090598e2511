SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       geolocation_state, count(*) AS n_copies
FROM geo_points
GROUP BY ALL
