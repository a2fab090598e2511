WITH texts AS (SELECT geolocation_city AS raw FROM geo_points),
${spellings},
points AS (
    SELECT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           normalized AS city, geolocation_state AS state,
           lat BETWEEN -35 AND 6 AND lng BETWEEN -75 AND -30 AND isfinite(lat + lng) AS usable,
           count(city) OVER (PARTITION BY prefix, city) AS n_city,
           count(state) OVER (PARTITION BY prefix, state) AS n_state
    FROM geo_points LEFT JOIN spellings ON raw = geolocation_city
    WHERE prefix IS NOT NULL
)
SELECT prefix AS zip_code_prefix, count(*) AS n_points, count(*) FILTER (usable) AS n_usable,
       avg(lat) FILTER (usable) AS lat, avg(lng) FILTER (usable) AS lng,
       first(city ORDER BY n_city DESC, city) AS city, first(state ORDER BY n_state DESC, state) AS state
FROM points
GROUP BY prefix
