WITH ${order_versions},
later AS (
    SELECT * FROM order_versions
    WHERE landed_at IS NULL OR landed_at < '2023-02-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC NULLS LAST) = 1
        AND change_type <> 'delete'
)
SELECT order_id,
       CASE WHEN a.updated_at IS NULL THEN 'added' WHEN b.updated_at IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           if(a.carrier IS DISTINCT FROM b.carrier, 'carrier', NULL),
           if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
           if(a.order_approved_at IS DISTINCT FROM b.order_approved_at, 'order_approved_at', NULL),
           if(a.order_delivered_carrier_date IS DISTINCT FROM b.order_delivered_carrier_date,
              'order_delivered_carrier_date', NULL),
           if(a.order_delivered_customer_date IS DISTINCT FROM b.order_delivered_customer_date,
              'order_delivered_customer_date', NULL),
           if(a.order_estimated_delivery_date IS DISTINCT FROM b.order_estimated_delivery_date,
              'order_estimated_delivery_date', NULL),
           if(a.order_purchase_timestamp IS DISTINCT FROM b.order_purchase_timestamp,
              'order_purchase_timestamp', NULL),
           if(a.order_status IS DISTINCT FROM b.order_status, 'order_status', NULL)) END AS changed_columns,
       a.order_status AS old_status, b.order_status AS new_status
FROM (SELECT DISTINCT * FROM shop_orders) a FULL JOIN later b USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
