SELECT order_id, order_status, carrier, order_estimated_delivery_date, updated_at,
       count(*) OVER same_order AS n_updates, min(updated_at) OVER same_order AS first_updated_at
FROM (SELECT DISTINCT * FROM order_updates)
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (same_order ORDER BY updated_at DESC, update_id DESC) = 1 AND change_type <> 'delete'
