WITH loads (load, landed_before) AS (
    VALUES (0, TIMESTAMP '-infinity'), (1, '2023-02-01'), (2, '2023-03-01'), (3, 'infinity')
),
${loaded_states},
wide AS (
    SELECT load, order_id, order_item_id,
           {product_id: product_id, seller_id: seller_id, price: price, freight_value: freight_value,
            order_status: order_status, order_purchase_timestamp: order_purchase_timestamp,
            order_delivered_customer_date: order_delivered_customer_date,
            order_estimated_delivery_date: order_estimated_delivery_date, carrier: carrier,
            customer_unique_id: customer_unique_id, customer_state: customer_state, seller_state: seller_state,
            category: coalesce(product_category_name_english, product_category_name),
            purchase_month: date_trunc('month', order_purchase_timestamp)::DATE} AS content
    FROM loaded_items
    LEFT JOIN loaded_orders USING (load, order_id)
    LEFT JOIN loaded_customers USING (load, customer_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_names USING (product_category_name)
), changes AS (
    SELECT now.order_id, now.order_item_id, max(now.load) AS changed_in
    FROM wide now LEFT JOIN wide earlier
        ON (earlier.order_id, earlier.order_item_id, earlier.load) = (now.order_id, now.order_item_id, now.load - 1)
    WHERE now.content IS DISTINCT FROM earlier.content
    GROUP BY ALL
)
SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value)
FROM (SELECT order_id, order_item_id, content.* FROM wide WHERE load = 3)
JOIN changes USING (order_id, order_item_id)
