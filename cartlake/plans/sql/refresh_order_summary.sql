WITH ${order_versions},
placed AS (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, order_status,
           update_id IS NULL AS is_before,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC NULLS LAST) = 1
               AND change_type <> 'delete' AS is_after
    FROM order_versions
), members AS (
    SELECT order_id, purchase_month, order_status, bool_or(is_before) AS was_in, bool_or(is_after) AS is_in
    FROM placed WHERE is_before OR is_after GROUP BY ALL
)
SELECT purchase_month, order_status, count(*) FILTER (was_in) AS n_before,
       count(*) FILTER (NOT is_in) AS n_left, count(*) FILTER (NOT was_in) AS n_entered,
       count(*) FILTER (is_in) AS n_after
FROM members
GROUP BY ALL
