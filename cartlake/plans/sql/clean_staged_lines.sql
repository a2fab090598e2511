WITH texts AS (SELECT unnest([order_item_id, price, shipped_at, city]) AS raw FROM staged_lines),
${readings},
${spellings},
cleaned AS (
    SELECT record_id,
           record_id > min(record_id) OVER (
               PARTITION BY l.order_id, l.order_item_id, l.seller_id, l.zip_code_prefix, l.city,
                            l.price, l.shipped_at, l.note) AS is_duplicate,
           concat_ws(',',
               CASE WHEN i.text IS NOT NULL AND i.whole IS NULL THEN 'bad_order_item_id' END,
               CASE WHEN p.text IS NOT NULL AND p.amount IS NULL THEN 'bad_price' END,
               CASE WHEN s.text IS NOT NULL AND s.moment IS NULL THEN 'bad_shipped_at' END,
               CASE WHEN coalesce(trim(l.order_id, ' '), '') = '' THEN 'missing_order_id' END) AS reasons,
           nullif(trim(l.order_id, ' '), '') AS order_id, i.whole AS order_item_id,
           nullif(trim(l.seller_id, ' '), '') AS seller_id,
           nullif(trim(l.zip_code_prefix, ' '), '') AS zip_code_prefix,
           coalesce(c.normalized, 'unknown') AS city, p.amount::DOUBLE AS price, s.moment AS shipped_at
    FROM staged_lines l
    LEFT JOIN readings i ON i.raw = l.order_item_id
    LEFT JOIN readings p ON p.raw = l.price
    LEFT JOIN readings s ON s.raw = l.shipped_at
    LEFT JOIN spellings c ON c.raw = l.city
)
SELECT record_id,
       CASE WHEN is_duplicate THEN 'duplicate' WHEN reasons <> '' THEN 'rejected' ELSE 'valid' END AS outcome,
       * EXCLUDE (record_id, is_duplicate)
FROM cleaned
