WITH checked AS (
    SELECT DISTINCT order_id, concat_ws(',',
        CASE WHEN order_status IN ('created', 'approved', 'shipped', 'delivered', 'canceled', 'unavailable')
             THEN NULL ELSE 'known_status' END,
        CASE WHEN order_approved_at IS NULL OR order_approved_at >= order_purchase_timestamp
             THEN NULL ELSE 'approval_after_purchase' END,
        CASE WHEN order_delivered_carrier_date IS NULL OR order_delivered_carrier_date >= order_approved_at
             THEN NULL ELSE 'handover_after_approval' END,
        CASE WHEN order_delivered_customer_date IS NULL
               OR order_delivered_customer_date >= order_delivered_carrier_date
             THEN NULL ELSE 'delivery_after_handover' END,
        CASE WHEN order_delivered_customer_date IS NOT NULL OR order_status <> 'delivered'
             THEN NULL ELSE 'delivered_has_date' END) AS reasons
    FROM shop_orders
)
SELECT order_id, CASE WHEN reasons = '' THEN 'valid' ELSE 'rejected' END AS side, reasons
FROM checked
