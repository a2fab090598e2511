-- The well-formed landed records, typed, with the names of the columns that hold a misfit.
${landed_cells},
texts AS (SELECT raw FROM landed_cells),
${readings},
landed_rows AS (
    SELECT file_id, dataset, landed_at, line_no,
           max(text) FILTER (column_name = 'order_id') AS order_id,
           max(whole) FILTER (column_name = 'order_item_id') AS order_item_id,
           max(text) FILTER (column_name = 'product_id') AS product_id,
           max(text) FILTER (column_name = 'seller_id') AS seller_id,
           max(amount) FILTER (column_name = 'price') AS price,
           max(amount) FILTER (column_name = 'freight_value') AS freight_value,
           max(text) FILTER (column_name = 'carrier') AS carrier,
           max(text) FILTER (column_name = 'customer_id') AS customer_id,
           max(text) FILTER (column_name = 'customer_unique_id') AS customer_unique_id,
           max(moment) FILTER (column_name = 'order_purchase_timestamp') AS purchased,
           max(moment) FILTER (column_name = 'order_delivered_customer_date') AS delivered,
           max(moment) FILTER (column_name = 'order_estimated_delivery_date') AS quoted,
           coalesce(list(column_name) FILTER (text IS NOT NULL AND CASE
               WHEN column_name IN ('price', 'freight_value') THEN amount IS NULL
               WHEN regexp_matches(column_name, '_(date|timestamp|at)$') THEN moment IS NULL
           END), []) AS misfits
    FROM landed_cells LEFT JOIN readings USING (raw)
    GROUP BY file_id, dataset, landed_at, line_no
)
