-- Every version of an order: its snapshot row, which has no update_id, and its changes.
order_versions AS (
    SELECT DISTINCT *, 'upsert' AS change_type FROM shop_orders
    UNION ALL BY NAME
    SELECT DISTINCT * FROM order_updates
)
