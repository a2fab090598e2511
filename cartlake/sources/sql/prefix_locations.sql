prefix_locations AS MATERIALIZED (
    SELECT geolocation_zip_code_prefix AS prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM geo_points
    WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30
      AND isfinite(geolocation_lat + geolocation_lng)
    GROUP BY ALL
)
