WITH ${items},
${judged_orders},
${prefix_locations},
measured AS (
    SELECT freight_value, lead_days,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS km
    FROM items
    LEFT JOIN judged_orders USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN prefix_locations a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN prefix_locations b ON b.prefix = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS n_items, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight, avg(lead_days) AS mean_lead_days
FROM measured
GROUP BY ALL
