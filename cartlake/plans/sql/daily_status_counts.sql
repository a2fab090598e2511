WITH ${order_versions},
times (order_id, bought, approved, shipped, delivered, seen) AS (
    SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, updated_at
    FROM shop_orders
), versions AS (
    SELECT order_id, updated_at, order_status, update_id, change_type FROM order_versions
    UNION ALL SELECT order_id, bought, 'created', NULL, '' FROM times WHERE bought < least(approved, shipped, delivered, seen)
    UNION ALL SELECT order_id, approved, 'approved', NULL, '' FROM times WHERE approved < least(shipped, delivered, seen)
    UNION ALL SELECT order_id, shipped, 'shipped', NULL, '' FROM times WHERE shipped < least(delivered, seen)
    UNION ALL SELECT order_id, delivered, 'delivered', NULL, '' FROM times WHERE delivered < seen
),
${status_periods}
SELECT d.status, day, count(*) FILTER (valid_from::DATE = day) AS n_entered,
       count(*) FILTER (valid_to::DATE = day) AS n_left,
       count(*) FILTER (is_current OR valid_to::DATE > day) AS n_orders
FROM (SELECT DISTINCT status, unnest([valid_from, valid_to])::DATE AS day FROM status_periods) d
JOIN status_periods p ON p.status IS NOT DISTINCT FROM d.status AND valid_from::DATE <= day
GROUP BY ALL
