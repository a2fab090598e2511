WITH ${prefix_locations},
distances AS (
    SELECT a.prefix, n_customers, seller_id,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS km
    FROM (SELECT customer_zip_code_prefix AS prefix, count(*) AS n_customers FROM shop_customers GROUP BY ALL)
    JOIN prefix_locations a USING (prefix)
    LEFT JOIN (SELECT * FROM sellers JOIN prefix_locations ON prefix = seller_zip_code_prefix) b ON true
)
SELECT prefix AS customer_zip_code_prefix, n_customers, arg_min(seller_id, (km, seller_id)) AS nearest_seller_id,
       min(km) AS nearest_km, count(*) FILTER (km <= 100) AS n_sellers_near
FROM distances
GROUP BY ALL
