WITH ${items},
${judged_orders}
SELECT seller_id, seller_state, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
       coalesce(sum(price), 0)::DOUBLE AS revenue, count(*) FILTER (is_valid) AS n_valid_deliveries,
       count(*) FILTER (is_late) AS n_late, n_late / nullif(n_valid_deliveries, 0) AS late_rate
FROM items LEFT JOIN judged_orders USING (order_id) LEFT JOIN sellers USING (seller_id)
GROUP BY seller_id, seller_state
