SELECT DISTINCT order_id, customer_id, carrier, order_purchase_timestamp, order_delivered_customer_date
FROM shop_orders
WHERE order_purchase_timestamp >= '2022-03-15' AND order_purchase_timestamp < '2022-09-15'
  AND order_status = 'delivered'
