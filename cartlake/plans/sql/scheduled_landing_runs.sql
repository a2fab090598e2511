WITH ${landed_rows},
runs AS (
    SELECT time_bucket(INTERVAL 6 HOUR, landed_at) + INTERVAL 6 HOUR AS run_at, count(*) AS n_files
    FROM landing_files WHERE dataset = 'order_items' GROUP BY ALL
), keys_so_far AS (
    SELECT run_at,
           count(*) FILTER (landed_at >= run_at - INTERVAL 6 HOUR) AS n_taken,
           max(file_id) FILTER (landed_at >= run_at - INTERVAL 6 HOUR) AS offered,
           max(file_id) FILTER (landed_at < run_at - INTERVAL 6 HOUR) AS kept,
           first(price ORDER BY file_id DESC) AS price
    FROM runs JOIN landed_rows ON landed_at < run_at
    WHERE dataset = 'order_items' AND order_id IS NOT NULL AND order_item_id IS NOT NULL
    GROUP BY run_at, order_id, order_item_id
)
SELECT run_at, n_files, coalesce(sum(n_taken), 0)::BIGINT AS n_records,
       count(offered) FILTER (kept IS NULL) AS n_inserted,
       count(*) FILTER (offered > kept) AS n_replaced, count(*) FILTER (offered < kept) AS n_stale,
       count(n_taken) AS n_table_rows, coalesce(sum(price), 0)::DOUBLE AS revenue
FROM runs LEFT JOIN keys_so_far USING (run_at)
GROUP BY ALL
