WITH ${items}
SELECT coalesce(i.order_id, o.order_id) AS order_id, order_item_id,
       CASE WHEN o.order_id IS NULL THEN 'item_only' WHEN i.order_id IS NULL THEN 'order_only'
            ELSE 'matched' END AS outcome,
       order_purchase_timestamp, landed_at, price::DOUBLE AS price
FROM items i
FULL JOIN (SELECT DISTINCT * FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL) o
    ON i.order_id = o.order_id
   AND landed_at BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 6 HOUR
