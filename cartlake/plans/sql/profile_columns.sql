WITH counts AS (
    SELECT column_name, raw, count(*) AS n
    FROM staged_lines UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        order_id, order_item_id, seller_id, zip_code_prefix, city, price, shipped_at, note))
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (raw IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (trim(raw, ' ') = ''), 0)::BIGINT AS n_blank,
       count(raw) AS n_distinct, min(length(raw))::INT AS min_length, max(length(raw))::INT AS max_length,
       first(raw ORDER BY n DESC, raw) FILTER (raw IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (raw IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
