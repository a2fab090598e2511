WITH ${judged_orders}
SELECT order_id, seller_id, carrier, delay_days::INT AS days_late,
       (epoch_us(order_delivered_carrier_date) - epoch_us(deadline)) / 3.6e9 AS handover_delay_hours,
       CASE WHEN handover_delay_hours > 0 THEN 'seller' WHEN handover_delay_hours <= 0 THEN 'carrier'
            ELSE 'unknown' END AS cause
FROM (SELECT order_id, seller_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY ALL)
JOIN judged_orders USING (order_id)
WHERE is_late AND seller_id IS NOT NULL
