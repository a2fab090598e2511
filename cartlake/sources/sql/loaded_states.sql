-- The current orders, items and customers after each row of loads(load, landed_before).
loaded_orders AS (
    FROM loads JOIN (SELECT *, '' AS change_type FROM shop_orders UNION ALL BY NAME FROM order_updates)
        ON update_id IS NULL OR landed_at < landed_before
    QUALIFY row_number() OVER (PARTITION BY load, order_id ORDER BY updated_at DESC, update_id DESC NULLS LAST) = 1
        AND change_type <> 'delete'
), loaded_items AS (
    FROM loads JOIN (SELECT *, '' AS change_type FROM order_items UNION ALL BY NAME FROM item_updates)
        ON update_id IS NULL OR landed_at < landed_before
    QUALIFY row_number() OVER (
        PARTITION BY load, order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
        AND change_type <> 'delete'
), loaded_customers AS (
    FROM loads JOIN (SELECT *, '' AS change_type FROM shop_customers UNION ALL BY NAME FROM customer_updates)
        ON update_id IS NULL OR landed_at < landed_before
    QUALIFY row_number() OVER (PARTITION BY load, customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
        AND change_type <> 'delete'
)
