WITH ${items},
distinct_orders AS (SELECT DISTINCT * FROM shop_orders),
orphans(relation, key_value) AS (
    SELECT 'item_order', order_id FROM items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'item_seller', seller_id FROM items ANTI JOIN sellers USING (seller_id)
    UNION ALL SELECT 'item_product', product_id FROM items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'payment_order', order_id
              FROM (SELECT DISTINCT * FROM order_payments) ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'review_order', order_id
              FROM (SELECT DISTINCT * FROM order_reviews) ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_item', order_id FROM distinct_orders ANTI JOIN items USING (order_id)
    UNION ALL SELECT 'order_payment', order_id FROM distinct_orders ANTI JOIN order_payments USING (order_id)
    UNION ALL SELECT 'order_customer', customer_id
              FROM distinct_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'product_category', product_category_name
              FROM products ANTI JOIN category_names USING (product_category_name)
)
SELECT relation, key_value, count(*) AS n_rows FROM orphans GROUP BY ALL
