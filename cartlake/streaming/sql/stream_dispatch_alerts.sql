SELECT order_id, min(updated_at) FILTER (order_status = 'approved') AS approved_at,
       approved_at + INTERVAL 120 HOUR AS deadline,
       min(updated_at) FILTER (change_type = 'delete'
           OR order_status IN ('shipped', 'delivered', 'canceled', 'unavailable')) AS closed_at
FROM order_updates
GROUP BY order_id
HAVING deadline < (SELECT max(updated_at) FROM order_updates) AND (closed_at IS NULL OR closed_at > deadline)
