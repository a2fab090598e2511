SELECT time_bucket(INTERVAL 6 HOUR, updated_at) AS window_start,
       CASE WHEN change_type = 'delete' THEN 'deleted' ELSE order_status END AS status, count(*) AS n_updates,
       count(*) FILTER (landed_at >= time_bucket(INTERVAL 6 HOUR, updated_at) + INTERVAL 6 HOUR) AS n_late,
       max(landed_at) AS last_landed_at
FROM (SELECT DISTINCT * FROM order_updates)
GROUP BY ALL
