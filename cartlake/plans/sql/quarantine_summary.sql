WITH ${landed_cells},
texts AS (SELECT raw FROM landed_cells),
${readings},
filled_cells AS (SELECT * FROM landed_cells JOIN readings USING (raw) WHERE text IS NOT NULL),
record_keys(dataset, column_name) AS (
    VALUES ('orders', 'order_id'), ('order_items', 'order_id'), ('order_items', 'order_item_id'),
           ('customers', 'customer_id'), ('order_reviews', 'review_id'), ('order_reviews', 'order_id')
), refusals(dataset, stage, reason, file_id) AS (
    SELECT dataset, 'convert', if(surplus < 0, 'too_few_fields', 'too_many_fields'), file_id
    FROM landed_records WHERE surplus <> 0
    UNION ALL
    SELECT dataset, 'clean', 'bad_' || column_name, file_id
    FROM filled_cells
    WHERE CASE WHEN column_name IN ('order_item_id', 'review_score') THEN whole IS NULL
               WHEN column_name = 'price' THEN amount IS NULL
               WHEN column_name IN ('order_purchase_timestamp', 'order_delivered_customer_date',
                                    'order_estimated_delivery_date', 'review_creation_date',
                                    'review_answer_timestamp') THEN moment IS NULL END
    UNION ALL
    SELECT dataset, 'clean', 'missing_' || column_name, file_id
    FROM (SELECT * FROM landed_records JOIN record_keys USING (dataset) WHERE surplus = 0)
    ANTI JOIN filled_cells USING (file_id, line_no, column_name)
)
SELECT dataset, stage, reason, count(*) AS n_records, count(DISTINCT file_id) AS n_files,
       min(file_id) AS first_file_id
FROM refusals
GROUP BY ALL
