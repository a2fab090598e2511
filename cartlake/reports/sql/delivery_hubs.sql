WITH RECURSIVE ${prefix_locations},
areas AS MATERIALIZED (
    SELECT prefix, lat, lng, count(*) AS n
    FROM shop_customers JOIN prefix_locations ON prefix = customer_zip_code_prefix
    GROUP BY ALL
), hubs(iteration, hub, lat, lng, n_customers) AS (
    SELECT 0, (row_number() OVER (ORDER BY n DESC, prefix))::INT AS hub, lat, lng, n FROM areas QUALIFY hub <= 8
    UNION ALL
    SELECT iteration + 1, hub, coalesce(sum(taken * lat) / sum(taken), hub_lat),
           coalesce(sum(taken * lng) / sum(taken), hub_lng), coalesce(sum(taken), 0)
    FROM (
        SELECT iteration, hub, h.lat AS hub_lat, h.lng AS hub_lng, a.lat, a.lng,
               CASE WHEN row_number() OVER (
                   PARTITION BY prefix ORDER BY (a.lat - h.lat) ^ 2 + (a.lng - h.lng) ^ 2, hub) = 1
               THEN n END AS taken
        FROM hubs h, areas a
        WHERE iteration < 10
    )
    GROUP BY iteration, hub, hub_lat, hub_lng
)
SELECT hub, lat, lng, n_customers FROM hubs WHERE iteration = 10
