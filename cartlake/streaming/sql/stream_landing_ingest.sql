WITH ${landed_rows},
outcomes AS (
    SELECT file_id, price,
           CASE WHEN surplus <> 0 THEN 'malformed'
                WHEN order_id IS NULL OR order_item_id IS NULL
                  OR list_has_any(misfits, ['shipping_limit_date', 'price', 'freight_value']) THEN 'rejected'
                ELSE 'loaded' END AS outcome
    FROM landed_records LEFT JOIN landed_rows USING (file_id, dataset, line_no)
    WHERE dataset = 'order_items'
)
SELECT file_id, count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome = 'rejected') AS n_rejected,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       coalesce(sum(price) FILTER (outcome = 'loaded'), 0)::DOUBLE AS revenue
FROM outcomes
GROUP BY ALL
