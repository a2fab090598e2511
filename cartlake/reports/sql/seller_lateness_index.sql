WITH ${judged_orders},
shipments AS (
    SELECT seller_id, is_late, avg(is_late::INT) OVER (PARTITION BY carrier, customer_state) AS route_rate
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
    JOIN judged_orders USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    WHERE is_valid
)
SELECT seller_id, count(*) AS n_shipments, count(*) FILTER (is_late) AS n_late,
       sum(route_rate) AS expected_late, n_late / nullif(expected_late, 0) AS lateness_index
FROM shipments
GROUP BY seller_id
