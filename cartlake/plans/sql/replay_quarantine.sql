WITH lines AS (
    SELECT *, replace(regexp_replace(trim(price, ' '), '^R\$ *', ''), ',', '.') AS local_price,
           regexp_replace(trim(shipped_at, ' '), '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$', '\3-\2-\1 \4:00') AS local_time
    FROM (SELECT min(record_id) AS record_id, * EXCLUDE (record_id) FROM staged_lines GROUP BY ALL)
), texts AS (SELECT unnest([order_item_id, price, shipped_at, local_price, local_time]) AS raw FROM lines),
${readings},
judged AS (
    SELECT record_id,
           concat_ws(',',
               CASE WHEN i.text IS NOT NULL AND i.whole IS NULL THEN 'bad_order_item_id' END,
               CASE WHEN p.text IS NOT NULL AND lp.amount IS NULL THEN 'bad_price' END,
               CASE WHEN s.text IS NOT NULL AND ls.moment IS NULL THEN 'bad_shipped_at' END,
               CASE WHEN coalesce(trim(l.order_id, ' '), '') = '' THEN 'missing_order_id' END) AS reasons,
           p.amount IS DISTINCT FROM lp.amount OR s.moment IS DISTINCT FROM ls.moment AS is_repaired,
           lp.amount::DOUBLE AS price, ls.moment AS shipped_at
    FROM lines l
    LEFT JOIN readings i ON i.raw = l.order_item_id
    LEFT JOIN readings p ON p.raw = l.price
    LEFT JOIN readings s ON s.raw = l.shipped_at
    LEFT JOIN readings lp ON lp.raw = l.local_price
    LEFT JOIN readings ls ON ls.raw = l.local_time
)
SELECT record_id, CASE WHEN reasons <> '' THEN 'held' WHEN is_repaired THEN 'recovered' ELSE 'valid' END AS outcome,
       reasons, price, shipped_at
FROM judged
