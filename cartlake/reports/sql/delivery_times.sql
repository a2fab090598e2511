WITH ${items},
${judged_orders}
SELECT order_id, order_item_id, due_date,
       CASE WHEN order_delivered_customer_date IS NULL THEN 'pending' WHEN NOT is_valid THEN 'invalid'
            WHEN is_late THEN 'late' ELSE 'on_time' END AS delivery_status,
       lead_days::INT AS lead_days, delay_days::INT AS delay_days
FROM items LEFT JOIN judged_orders USING (order_id)
