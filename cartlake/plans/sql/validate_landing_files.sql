WITH ${landed_cells},
declarations(dataset, declared) AS (
    VALUES ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                       'order_approved_at', 'order_delivered_carrier_date',
                       'order_delivered_customer_date', 'order_estimated_delivery_date', 'carrier']),
           ('order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id',
                            'shipping_limit_date', 'price', 'freight_value']),
           ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix',
                          'customer_city', 'customer_state']),
           ('order_reviews', ['review_id', 'order_id', 'review_score', 'review_comment_title',
                              'review_comment_message', 'review_creation_date', 'review_answer_timestamp'])
), counts AS (
    SELECT file_id, count(surplus) AS n_records,
           count(*) FILTER (surplus < 0) AS n_short, count(*) FILTER (surplus > 0) AS n_long
    FROM landing_files LEFT JOIN landed_records USING (file_id)
    GROUP BY ALL
)
SELECT file_id, dataset, n_records, n_short, n_long,
       array_to_string(list_sort([c FOR c IN declared IF c NOT IN header]), ',') AS missing_columns,
       array_to_string(list_sort([c FOR c IN header IF c NOT IN declared]), ',') AS extra_columns,
       [c FOR c IN header IF c IN declared] <> [c FOR c IN declared IF c IN header] AS reordered,
       nullif(min(file_id) OVER (PARTITION BY dataset, content), file_id) AS duplicate_of
FROM landing_files
JOIN landed_headers USING (file_id, dataset)
JOIN counts USING (file_id)
JOIN declarations USING (dataset)
