WITH lines AS (
    SELECT * REPLACE (
        regexp_replace(trim(shipped_at, ' '), '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$', '\3-\2-\1 \4:00') AS shipped_at)
    FROM staged_lines
), texts AS (SELECT unnest([order_item_id, price, shipped_at]) AS raw FROM lines),
${readings}
SELECT record_id, i.whole::INT AS item_no, nullif(trim(zip_code_prefix, ' '), '') AS zip,
       p.amount::DOUBLE AS price, s.moment AS shipped_at,
       concat_ws(',',
           CASE WHEN i.text IS NOT NULL AND i.whole IS NULL THEN 'bad_item_no' END,
           CASE WHEN p.text IS NOT NULL AND p.amount IS NULL THEN 'bad_price' END,
           CASE WHEN s.text IS NOT NULL AND s.moment IS NULL THEN 'bad_shipped_at' END) AS reasons
FROM lines l
LEFT JOIN readings i ON i.raw = l.order_item_id
LEFT JOIN readings p ON p.raw = l.price
LEFT JOIN readings s ON s.raw = l.shipped_at
