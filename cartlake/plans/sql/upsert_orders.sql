WITH ${order_versions}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, carrier, updated_at, update_id
FROM order_versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC NULLS LAST) = 1
    AND change_type <> 'delete'
