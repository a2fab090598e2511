WITH ${items},
${judged_orders}
SELECT order_id, order_item_id, product_id, seller_id, price::DOUBLE AS price,
       freight_value::DOUBLE AS freight_value, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_estimated_delivery_date, carrier, customer_unique_id,
       customer_state, seller_state,
       coalesce(product_category_name_english, product_category_name) AS category, purchase_month
FROM items
LEFT JOIN judged_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_names USING (product_category_name)
