WITH ${clean_landed}
SELECT seller_id, seller_state, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_unique_id) AS n_buyers,
       count(DISTINCT product_category_name) AS n_categories, count(*) AS n_items,
       coalesce(sum(price), 0)::DOUBLE AS revenue,
       count(*) FILTER (is_valid) AS n_valid_deliveries, count(*) FILTER (is_late) AS n_late
FROM clean_items
LEFT JOIN clean_orders USING (order_id)
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN products USING (product_id)
GROUP BY ALL
