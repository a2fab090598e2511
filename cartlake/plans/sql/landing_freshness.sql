WITH landed AS (SELECT *, time_bucket(INTERVAL 6 HOUR, landed_at) AS slice_start FROM landing_files),
slices AS (
    SELECT unnest(generate_series(
        min(slice_start), greatest(max(slice_start), TIMESTAMP '2023-01-03 18:00'), INTERVAL 6 HOUR)) AS slice_start
    FROM landed
), deliveries AS (
    SELECT dataset, slice_start, count(file_id) AS n_files, coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes,
           sum(count(file_id)) OVER (PARTITION BY dataset ORDER BY slice_start) AS files_so_far
    FROM (SELECT *, unnest(['orders', 'order_items', 'customers', 'order_reviews']) AS dataset FROM slices)
    LEFT JOIN landed USING (dataset, slice_start)
    GROUP BY dataset, slice_start
)
SELECT dataset, slice_start, n_files, n_bytes,
       count(*) FILTER (n_files = 0) OVER (PARTITION BY dataset, files_so_far ORDER BY slice_start) AS silent_slices
FROM deliveries
