WITH updates AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, updated_at) AS slice,
           time_bucket(INTERVAL 6 HOUR, landed_at) > slice AS missed,
           (epoch_us(landed_at) - epoch_us(updated_at)) / 3.6e9 AS delay_hours,
           EXISTS (SELECT 1 FROM order_updates other
                   WHERE other.order_id = u.order_id
                     AND other.updated_at > u.updated_at AND other.landed_at < u.landed_at) AS overtaken
    FROM (SELECT DISTINCT * FROM order_updates) u
)
SELECT landed_at::DATE AS landing_date, count(*) AS n_updates, count(*) FILTER (missed) AS n_missed,
       count(DISTINCT slice) FILTER (missed) AS n_slices_to_reload, count(*) FILTER (overtaken) AS n_overtaken,
       max(delay_hours) AS max_delay_hours, avg(delay_hours) AS mean_delay_hours
FROM updates
GROUP BY ALL
