WITH loads (load, landed_before) AS (
    VALUES (0, TIMESTAMP '-infinity'), (1, '2023-02-01'), (2, '2023-02-01 06:00'), (3, 'infinity')
),
${loaded_states},
sales AS (
    SELECT load, carrier, seller_id, order_id, price,
           order_delivered_customer_date >= order_purchase_timestamp AS is_valid,
           is_valid AND order_delivered_customer_date::DATE
               > coalesce(order_estimated_delivery_date::DATE, order_purchase_timestamp::DATE + 30) AS is_late
    FROM loaded_items LEFT JOIN loaded_orders USING (load, order_id)
), figures AS (
    SELECT load AS run, carrier, seller_id, count(DISTINCT order_id) AS n_orders, count(order_id) AS n_items,
           coalesce(sum(price), 0) AS revenue, count(*) FILTER (is_valid) AS n_valid_deliveries,
           count(*) FILTER (is_late) AS n_late
    FROM (FROM sales UNION ALL BY NAME SELECT DISTINCT unnest([0, 1, 2, 3]) AS load, carrier, seller_id FROM sales)
    GROUP BY ALL
)
SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM figures
QUALIFY [n_orders, n_items, revenue, n_valid_deliveries, n_late]
    <> lag([n_orders, n_items, revenue, n_valid_deliveries, n_late], 1, [0, 0, 0, 0, 0])
       OVER (PARTITION BY carrier, seller_id ORDER BY run)
